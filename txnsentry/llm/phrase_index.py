"""Benchmark passages in training documents, found with a positional inverted index.

Every run of ``WINDOW`` benchmark words is a phrase.  The terms that are rarest in
the training texts are chosen so that each phrase holds two of them, and only
their postings (text, position) are stored.  A posting less the term's offset in
the benchmark item says where the item would begin; texts in which two postings
agree on that are compared word by word with the item.  The same postings tell
where the two terms of a phrase stand near each other, as in a reworded passage.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsentry.operators.skew import salted_join
from txnsentry.session import new_work_dir

WINDOW = 13
ANCHORS = 2                        # rare terms looked up for each phrase
PERCENT = 5                        # share of hit words from which a document counts as contaminated
_HOT = 200_000
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lowered, _BETWEEN_WORDS), lambda w: w != "")


def _saved(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _phrases(items: DataFrame, counts: DataFrame) -> DataFrame:
    """``item`` and ``anchors`` of the phrases: the terms to look up, the rarest two of each, with their ``offset``."""
    terms = items.select("item", "size", F.posexplode("item_words").alias("offset", "term"))
    ranked = terms.join(counts, "term", "left").groupBy("item", "size").agg(F.sort_array(F.collect_list(
        F.struct("offset", F.coalesce("postings", F.lit(0)).alias("postings"), "term"))).alias("t"))
    phrase = lambda start: F.slice(F.sort_array(F.transform(
        F.slice("t", start + 1, WINDOW), lambda x: F.struct(x["postings"], x["term"], x["offset"]))), 1, ANCHORS)
    starts = F.sequence(F.lit(0), F.greatest(F.col("size") - WINDOW, F.lit(0)))
    return ranked.select("item", F.explode(F.array_distinct(F.transform(starts, phrase))).alias("anchors"))


def find_phrases(texts: DataFrame, items: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of ``items`` (``item``, ``item_words``) in ``texts`` (``node``, ``text``).

    Returns ``node``, ``item``, ``start`` (of the phrase in the text, from 0) and
    ``length``, once for each occurrence.  Items shorter than a phrase are one
    phrase; those without words have none.  With them come the stored postings
    (``node``, ``at``, ``term``) and the pairs of terms looked up for the phrases
    (``item``, ``term``, ``other``), as ``find_near_pairs`` takes them.
    """
    items = _saved(items.withColumn("size", F.size("item_words")).where("size > 0"), f"{folder}/items")
    vocabulary = items.select(F.explode("item_words").alias("term")).distinct()
    tokens = texts.select("node", F.posexplode(words(F.col("text"))).alias("at", "term"))
    counts = _saved(tokens.select("term").join(vocabulary, "term", "left_semi").groupBy("term").agg(
        F.count(F.lit(1)).alias("postings")), f"{folder}/counts")
    phrases = _saved(_phrases(items, counts), f"{folder}/phrases")
    anchors = _saved(phrases.select("item", F.explode("anchors").alias("x")).select("item", "x.offset", "x.term").distinct(), f"{folder}/anchors")
    postings = _saved(tokens.join(anchors.select("term").distinct(), "term", "left_semi"), f"{folder}/postings")

    begins = postings.join(anchors, "term").groupBy("node", "item", (F.col("at") - F.col("offset")).alias("begin")).agg(
        F.count_distinct("offset").alias("agreeing"))
    needed = F.least(F.col("size"), F.lit(ANCHORS))
    places = begins.join(items, "item").where(F.col("agreeing") >= needed).select("node", "item", "begin")
    places = _saved(places, f"{folder}/places")
    found = texts.join(places.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]).select(
        "node", words(F.col("text")).alias("text_words"))
    compared = salted_join(places, found, ["node"], ["item", "begin"], target_rows=_HOT).join(items, "item")
    length = F.least(F.col("size"), F.lit(WINDOW))
    same = lambda start: (F.col("begin") + start >= 0) & (
        F.slice("text_words", F.greatest(F.col("begin") + start, F.lit(0)) + 1, length) == F.slice("item_words", start + 1, length))
    starts = F.filter(F.sequence(F.lit(0), F.col("size") - length), same)
    hits = compared.select("node", "item", "begin", length.alias("length"), F.explode(starts).alias("s")).select(
        "node", "item", (F.col("begin") + F.col("s")).alias("start"), "length")
    pairs = phrases.where(F.size("anchors") == ANCHORS).select(
        "item", F.col("anchors")[0]["term"].alias("term"), F.col("anchors")[1]["term"].alias("other")).distinct()
    return hits, postings, pairs


def find_near_pairs(postings: DataFrame, pairs: DataFrame, within: int) -> DataFrame:
    """Texts in which the two terms of a pair stand at most ``within`` words apart, in any order.

    ``postings`` has ``node``, ``at`` and ``term``, ``pairs`` has ``item``, ``term`` and
    ``other``.  Returns ``node``, ``item``, ``at`` of the term and ``near`` of the other.
    Postings meet by stretches of ``within`` words, so that a long text is never
    paired with itself; those of repeated texts count once.
    """
    if within < 1:
        raise ValueError("within must be positive")
    postings = postings.select("node", "at", "term").distinct()
    stretch = F.floor(F.col("at") / within)
    one = postings.join(pairs, "term").select("node", "item", "at", "other", F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"))
    other = postings.select("node", F.col("at").alias("near"), F.col("term").alias("other"), stretch.alias("stretch"))
    return one.join(other, ["node", "other", "stretch"]).where(F.abs(F.col("at") - F.col("near")).between(1, within)).select(
        "node", "item", "at", "near").distinct()


def find_near(postings: DataFrame, terms: tuple[str, str], within: int) -> DataFrame:
    """Texts in which two terms stand at most ``within`` words apart: ``node``, ``at`` and ``near``, by the first term's posting.

    ``postings`` has ``node``, ``at`` and ``term``.
    """
    pair = postings.sparkSession.range(1).select(F.lit(0).alias("item"), F.lit(terms[0]).alias("term"), F.lit(terms[1]).alias("other"))
    return find_near_pairs(postings, pair, within).drop("item")


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _with_hits(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str, spread_by: str,
               near: bool = False) -> DataFrame:
    """``docs`` with ``_words``, ``_hit`` and ``_items`` of each text, and ``_near`` if wanted."""
    folder = new_work_dir(docs.sparkSession, "phrases")
    texts = docs.select(_text_key(F.col(text_col)).alias("node"), F.col(text_col).alias("text"))
    entries = benchmark.select(
        F.struct(F.col(item_col).cast("string").alias("id"), F.md5(F.coalesce(item_text_col, F.lit(""))).alias("text")).alias("item"),
        words(F.col(item_text_col)).alias("item_words")).dropDuplicates(["item"])
    hits, postings, pairs = find_phrases(texts, entries, folder)
    hits = _saved(hits, f"{folder}/hits")
    covered = hits.select("node", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct() \
        .groupBy("node").agg(F.count(F.lit(1)).alias("_hit"))
    listed = hits.groupBy("node").agg(F.array_sort(F.collect_set("item.id")).alias("_items"))
    found = covered.join(listed, "node")
    if near:
        close = find_near_pairs(postings, pairs, WINDOW - 1).groupBy("node").agg(F.array_sort(F.collect_set("item.id")).alias("_near"))
        found = found.join(close, "node", "full")
    found = _saved(found.withColumnRenamed("node", "_node"), f"{folder}/found")
    rows = docs.withColumn("_node", _text_key(F.col(text_col))).withColumn("_words", F.size(words(F.col(text_col))).cast("long"))
    return salted_join(rows, found, ["_node"], [spread_by], "left", target_rows=_HOT).drop("_node")


def _contaminated() -> Column:
    hit = F.coalesce("_hit", F.lit(0))
    return (hit > 0) & (hit * 100 >= F.col("_words") * PERCENT)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", near: bool = False) -> DataFrame:
    """How much of every row's text are benchmark passages.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside any phrase found),
    ``items`` (sorted ids, as text) and ``contaminated``: at least five per cent of
    the words are hit.  Null and empty texts have no words and are clean.  Benchmark
    rows that repeat an id count as one item; those with a null id are hit but not listed.

    With ``near``, ``near_items`` follows: sorted ids of the items of which the two
    rarest terms of a phrase stand as close together in the text as a phrase is long,
    whether or not the phrase is there word by word.
    """
    none = F.array().cast("array<string>")
    return _with_hits(docs.select(id_col, text_col), benchmark, text_col, item_col, item_text_col, id_col, near).select(
        id_col, F.col("_words").alias("n_words"), F.coalesce("_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("_items", none).alias("items"), _contaminated().alias("contaminated"),
        *([F.coalesce("_near", none).alias("near_items")] if near else []))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    return _with_hits(docs, benchmark, text_col, item_col, item_text_col, id_col).where(~_contaminated()).select(*docs.columns)
