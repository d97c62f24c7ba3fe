"""Near-duplicate documents by MinHash, with sequential Bayesian pruning.

A text is the set of its runs of five words.  Signatures are cut into bands;
texts that agree on a whole band share a bucket and are candidates.  A candidate
pair's signatures are compared batch by batch, and the pair is dropped as soon as
the posterior chance that it is similar enough falls below ``MISSED``.  Pairs that
survive all batches are confirmed on their full sets.

Equal texts are one node from the start.  The bands are worked through in parts:
in each bucket of a part one node is the hub that all others are compared with, and
what they join is one group from then on, so a large group of copies costs a few
pairs for each member.  What is left are texts that share a band and are in different
groups.  A text can be similar to another only as far as its shingles occur outside
its group; those that fall short of the threshold are dropped.  The rest meet in longer
bands, first with the text there that has most frequent shingles: versions of one text
lie around it, and those that are similar to it need no comparison with each other.
Two texts that are still apart either share a rare shingle, by which they are found, or
must reach the threshold with frequent ones alone.  Most texts of a large group have too
few of these, so its pairs are not gone through, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsentry.llm.rolling import RunHasher, mix
from txnsentry.operators.skew import salted_join
from txnsentry.session import new_work_dir

SHINGLE = 5
SIMILARITY = 75                    # per cent of the union that two sets share at least
BANDS, ROWS = 48, 5                # a pair at the threshold shares no band once in 400,000
MISSED = 1e-6                      # chance at which a candidate counts as not similar
HUB_BANDS = (4, 12)                # bands whose buckets are compared with a hub together, before the rest is looked at
LONG_BANDS, LONG_ROWS = 240, 10    # drawn from the same signatures: a pair at the threshold shares none once in 10,000
RARE = 20                          # texts that hold a rare shingle at most: bounds the pairs that meet by it
_NAMED = 500_000                   # nodes (16 bytes each) that are broadcast to pick their texts; more are joined
_BATCH = 12                        # signature values compared at a time
_CHUNK = 4096                      # shingles hashed at once: bounds memory for very long texts
_HOT = 200_000                     # pairs of one text that one task joins
_SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LONG = np.array([_random.choice(BANDS * ROWS, LONG_ROWS, replace=False) for _ in range(LONG_BANDS)])


def shingles(text: str | None, hasher: RunHasher) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; one hash for fewer words, none without words."""
    data = np.frombuffer((text or "").encode().lower(), dtype=np.uint8)   # bytes.lower changes A-Z alone
    edges = np.flatnonzero(np.diff(_SPACES[data].astype(np.int8), prepend=1, append=1))
    if not len(edges):
        return np.empty(0, np.uint64)
    words = hasher.between(hasher.sums(data), edges[::2], edges[1::2])
    return np.unique(hasher.every(hasher.sums(words), min(SHINGLE, len(words))))


def signature(values: np.ndarray) -> np.ndarray:
    """The low half of the least value of a non-empty set under each hash function."""
    least = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(values), _CHUNK):
        hashed = (values[start:start + _CHUNK] * _FACTORS[:, None]) >> np.uint64(32)
        np.minimum(least, hashed.min(axis=1).astype(np.uint32), out=least)
    return least.astype(np.uint16)


def _sketch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = RunHasher()
    for batch in batches:
        sizes, signatures = [], []
        for text in batch.pop("text"):
            values = shingles(text, hasher)
            sizes.append(len(values))
            signatures.append(signature(values).tobytes() if len(values) else None)
        yield batch.assign(n_shingles=sizes, signature=signatures)


def _sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = RunHasher()
    for batch in batches:
        yield pd.DataFrame({"node": batch["node"], "values": [shingles(t, hasher).view(np.int64) for t in batch["text"]]})


def _long_buckets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch.pop("signature")), dtype=np.uint16).reshape(len(batch), -1).astype(np.uint64)
        for band, columns in enumerate(_LONG):
            yield batch.assign(bucket=mix((values[:, columns] * _FACTORS[:LONG_ROWS]).sum(axis=1) + np.uint64(band)).view(np.int64))


@cache
def least_matches() -> tuple[int, ...]:
    """After each batch, the matching values below which a pair is dropped.

    With every similarity equally likely beforehand, the posterior after ``m``
    matches of ``n`` is Beta(m + 1, n - m + 1); its upper tail is a binomial sum.
    """
    from math import comb
    t = SIMILARITY / 100
    tail = lambda m, n: sum(comb(n + 1, k) * t**k * (1 - t) ** (n + 1 - k) for k in range(m + 1))
    return tuple(next(m for m in range(n + 1) if tail(m, n) >= MISSED) for n in range(_BATCH, len(_FACTORS) + 1, _BATCH))


def _plausible(one: pd.Series, other: pd.Series) -> pd.Series:
    a, b = (np.frombuffer(b"".join(s), dtype=np.uint16).reshape(len(s), -1) for s in (one, other))
    left, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for i, least in enumerate(least_matches()):
        part = slice(i * _BATCH, (i + 1) * _BATCH)
        matches[left] += (a[left, part] == b[left, part]).sum(axis=1)
        left = left[matches[left] >= least]
    kept = np.zeros(len(a), dtype=bool)
    kept[left] = True
    return pd.Series(kept)


def _similar(one: pd.Series, other: pd.Series) -> pd.Series:
    def linked(a: np.ndarray, b: np.ndarray) -> bool:
        both = np.sort(np.concatenate([a, b]), kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= SIMILARITY * (len(both) - shared)
    return pd.Series([linked(x, y) for x, y in zip(one, other)], dtype=bool)


def _saved(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _both(pairs: DataFrame, nodes: DataFrame, value: str) -> DataFrame:
    """Pairs with a value of each end, as ``x`` and ``y``.

    Both tables are read from storage, so adaptive execution sees the sizes and splits the pairs of a hub.
    """
    for end, name in (("a", "x"), ("b", "y")):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col(value).alias(name)), end)
    return pairs


def _confirmed(pairs: DataFrame, close: DataFrame, folder: str) -> DataFrame:
    """The candidate pairs that are similar: pruned by signatures, then checked on full sets."""
    pairs = _saved(pairs.toDF("a", "b").distinct(), f"{folder}/candidates")
    likely = _saved(_both(pairs, close, "signature").where(F.pandas_udf(_plausible, "boolean")("x", "y")).select("a", "b"), f"{folder}/likely")
    return _saved(_both(likely, close, "values").where(F.pandas_udf(_similar, "boolean")("x", "y")).select("a", "b"), f"{folder}/links")


def _components(links: DataFrame, folder: str, steps: int = 1 << 30) -> DataFrame:
    """``node``, ``component``: the smallest node that each linked node can reach.

    Labels fall to the smallest neighbouring label, then to that label's own
    label, until none changes.  With fewer ``steps`` equal labels still mean one
    component, but a component may have several.  Hot labels are split by adaptive
    execution, as each join reads freshly dealt rows on both sides.
    """
    edges = _saved(links.union(links.select("b", "a")).toDF("node", "to").distinct(), f"{folder}/edges")
    labels = _saved(edges.groupBy("node").agg(F.least("node", F.min("to")).alias("component")), f"{folder}/labels-0")
    for step in range(1, steps + 1):
        near = edges.join(labels, "node").groupBy(F.col("to").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        after = _saved(lower.join(jump, "via").select(
            "node", F.least("via", "further").alias("component"), (F.least("via", "further") < F.col("old")).alias("changed")),
            f"{folder}/labels-{step}")
        labels = after.select("node", "component")
        if after.where("changed").isEmpty():
            break
    return labels


def text_key(text: Column) -> Column:
    """Digest by which equal texts are one; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _size_fits(one: str, other: str) -> Column:
    """Whether sets of these sizes can be similar at all: the smaller one is their greatest overlap."""
    return F.least(one, other) * 100 >= F.greatest(one, other) * SIMILARITY


def _grouped(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``members`` with the group of each node, which is itself unless it is linked."""
    if groups is None:
        return members.withColumn("component", F.col("node"))
    return members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _mixed(members: DataFrame, key: str, *also: Column) -> DataFrame:
    """The values of ``key`` that occur in more than one group."""
    return members.groupBy(key).agg(F.min("component").alias("one"), F.max("component").alias("two"), *also).where("one < two").drop("one", "two")


def _hub_pairs(members: DataFrame, turn: int, *rank: Column) -> DataFrame:
    """Every member of a bucket with one node of another group: the bucket's first one by ``rank``, then in an order that all buckets share."""
    hub = F.min(F.struct(*rank, F.xxhash64("node", F.lit(turn)).alias("order"), "node", "size", "component")).alias("hub")
    met = salted_join(members, _mixed(members, "bucket", hub), ["bucket"], ["node"], target_rows=_HOT)
    return met.where((F.col("component") != F.col("hub.component")) & _size_fits("size", "hub.size")).select("node", "hub.node")


def _hopeful(texts: DataFrame) -> DataFrame:
    """The texts of which enough shingles occur in other groups.

    ``common`` is the number of these shingles, ``frequent`` that of those in more than
    ``RARE`` texts, and ``rare`` lists the others, those in the fewest texts first.
    """
    every = texts.select("node", "component", F.explode("values").alias("shingle"))
    shared = every.join(_mixed(every, "shingle", F.count(F.lit(1)).alias("texts")), "shingle")
    common = shared.groupBy("node").agg(
        F.count(F.lit(1)).alias("common"), F.count_if(F.col("texts") > RARE).alias("frequent"),
        F.sort_array(F.collect_list(F.when(F.col("texts") <= RARE, F.struct("texts", "shingle")))).alias("rare"))
    return texts.join(common, "node").where(F.col("common") * 100 >= F.col("size") * SIMILARITY)


def _fitting(met: DataFrame, overlap: str) -> DataFrame:
    """Members of long buckets for which the smallest set there, and the most ``overlap`` of any, still allow a link."""
    limits = _mixed(met, "bucket", F.min("size").alias("least"), F.max(overlap).alias("most"))
    return met.join(limits, "bucket").where(_overlap_fits(overlap, "most", "size", "least")).drop("least", "most")


def _overlap_fits(common: str, other_common: str, size: str, other_size: str) -> Column:
    """Whether two sets can overlap enough: for similar ones it is at least a fixed share of both sizes together."""
    return F.least(common, other_common) * (100 + SIMILARITY) >= (F.col(size) + F.col(other_size)) * SIMILARITY


def _apart(texts: DataFrame, key: str, overlap: str) -> DataFrame:
    """Pairs of different groups that agree on ``key`` and can overlap enough."""
    met = F.expr(f"l.{key} = r.{key} and l.node < r.node and l.component != r.component")
    return texts.alias("l").join(texts.alias("r"), met & _overlap_fits(f"l.{overlap}", f"r.{overlap}", "l.size", "r.size")).select("l.node", "r.node")


def _by_rare(texts: DataFrame) -> DataFrame:
    """Each text with the rare shingles of which a similar text must hold one, unless frequent ones suffice.

    A similar text holds a fixed share of this one.  What the frequent shingles cannot make up
    of it must be rare ones, so as many of these, less one, can be left out at the end.
    """
    needed = F.greatest(F.lit(1), F.ceil(F.col("size") * SIMILARITY / 100) - F.col("frequent"))
    first = F.slice("rare", 1, F.greatest(F.lit(0), F.size("rare") - needed + 1).cast("int"))
    return texts.select("node", "size", "common", "component", F.explode(first.getField("shingle")).alias("shingle"))


def _rest_links(members: DataFrame, close: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """The links between groups that ``links`` leave apart."""
    # Groups must be whole here: parts of one would meet as if they were strangers.
    members = _grouped(members, _components(links, f"{folder}/groups-0"))
    still = members.join(_mixed(members, "bucket"), "bucket", "left_semi").select("node", "component").distinct()
    rest = _saved(_hopeful(close.join(still, "node")).drop("rare"), f"{folder}/open")
    long = rest.select("node", "size", "common", "frequent", "component", "signature").mapInPandas(
        _long_buckets, "node binary, size long, common long, frequent long, component binary, bucket long")
    long = _saved(_fitting(long, "common"), f"{folder}/long")
    # The most central text has many frequent shingles and few others.
    central = F.least(F.lit(0), F.col("size") * SIMILARITY - F.col("frequent") * (100 + SIMILARITY)).alias("rank")
    found = _confirmed(_hub_pairs(long, len(HUB_BANDS), central), close, f"{folder}/hubs")

    groups = _components(links.union(found), f"{folder}/groups-1")
    rest = rest.drop("common", "frequent", "component").join(long.select("node").distinct(), "node")
    rest = _saved(_hopeful(_grouped(rest, groups)).select("node", "size", "common", "frequent", "rare", "component"), f"{folder}/left")
    met = long.select("node", "bucket").join(rest.select("node", "size", "frequent", "component"), "node")
    met = _saved(_fitting(met.where(F.col("frequent") * 100 >= F.col("size") * SIMILARITY), "frequent"), f"{folder}/met")
    rare = _saved(_by_rare(rest), f"{folder}/rare")
    pairs = _apart(met, "bucket", "frequent").union(_apart(rare, "shingle", "common"))
    return found.union(_confirmed(pairs, close, f"{folder}/pairs"))


def _marked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row's ``id``, ``node``, ``n_shingles`` and ``first``: the smallest id of its group with the text that has it."""
    folder = new_work_dir(docs.sparkSession, "near-copies")
    texts = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("node"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = _saved(texts.mapInPandas(_sketch, f"id {kind}, node binary, n_shingles long, signature binary"), f"{folder}/rows")
    nodes = _saved(rows.where("n_shingles > 0").groupBy("node").agg(
        F.first("signature").alias("signature"), F.first("n_shingles").alias("size"), F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "node")).alias("least")), f"{folder}/nodes")
    width = 2 * ROWS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(BANDS)])
    buckets = nodes.select("node", "size", F.posexplode(bands).alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("one"), F.max("node").alias("two")).where("one < two").select("bucket")
    members = _saved(salted_join(buckets, shared, ["bucket"], ["node"], target_rows=_HOT), f"{folder}/members")

    named = _saved(members.select("node").distinct(), f"{folder}/named")
    named = F.broadcast(named) if named.count() <= _NAMED else named
    sets = texts.select("node", "text").join(named, "node", "left_semi").mapInPandas(_sets, "node binary, values array<long>").dropDuplicates(["node"])
    close = _saved(nodes.select("node", "size", "signature").join(sets, "node"), f"{folder}/close")

    links = groups = None
    done = 0
    for turn, count in enumerate(HUB_BANDS):
        part = _grouped(members.where(F.col("band").between(done, done + count - 1)), groups)
        more = _confirmed(_hub_pairs(part, turn), close, f"{folder}/turn-{turn}")
        links = more if links is None else links.union(more)
        done += count
        groups = _components(links, f"{folder}/groups-{turn}", steps=2)
    links = links.union(_rest_links(members, close, links, f"{folder}/rest"))
    groups = _components(links, f"{folder}/groups")

    linked = nodes.select("node", "least").join(groups, "node")
    least = linked.groupBy("component").agg(F.min("least").alias("first"))
    linked = salted_join(linked.select("node", "component"), least, ["component"], ["node"], target_rows=_HOT).select("node", "first")
    alone = nodes.join(groups, "node", "left_anti").select("node", F.col("least").alias("first"))
    return salted_join(rows.drop("signature"), linked.union(alone), ["node"], ["id"], "left", target_rows=_HOT)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that can be reached over links, and ``kept``
    marks the rows that have it.  Null and empty texts have no shingles and are
    linked with nothing.  A null id gets the smallest known id of its group, if any;
    rows that repeat an id and its text get equal results.
    """
    return _marked(docs, id_col, text_col).select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id")) \
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies: that with the smallest id.

    Texts without words are no copies of each other; only rows that repeat both id
    and text become one.
    """
    own = F.col("first").isNull() | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("node") == F.col("first.node")))
    stay = _marked(docs, id_col, text_col).where(own).select(F.col("id").alias("_stay_id"), F.col("node").alias("_stay_text")).distinct()
    keyed = docs.withColumn("_own_text", text_key(F.col(text_col)))
    return keyed.join(stay, keyed[id_col].eqNullSafe(stay["_stay_id"]) & (keyed["_own_text"] == stay["_stay_text"]), "left_semi") \
        .dropDuplicates([id_col, "_own_text"]).drop("_own_text")
