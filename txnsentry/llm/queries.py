"""The corpus operators applied to the tables of a folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.llm.hash_shards import assign_shards
from txnsentry.llm.html_blocks import extract_text
from txnsentry.llm.near_copies import near_copies
from txnsentry.llm.neighbour_votes import fit_quality, quality_score
from txnsentry.llm.phrase_index import contamination
from txnsentry.llm.piece_lattice import decode_ids, encode_texts
from txnsentry.llm.source_mix import mix_sources
from txnsentry.llm.token_bridge import align_tokens, weigh_links
from txnsentry.llm.url_rules import Rule, judge_urls

# Where crawled pages are welcome, by host and path.
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

SHARD_BYTES = 8 << 20
SOURCE_WEIGHTS = (3, 1, 2)         # of the sources in order of their names, in turn
MIX_SHARE = 1.5                    # words of the mix for each word of the documents
SEGMENTATIONS = 4                  # ways to split a text into pieces, the best one included


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block for the URL of every page, with the rule that decided."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, "url", URL_RULES).select("page_id", "judged.*")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Article text of every page, without menus, adverts, small print and comments."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark words in each document, the items that they come from, and items whose rare terms stand close together in it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text"), near=True)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "near_items")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of each document, with the hash prefix that names it and its size."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, limit=SHARD_BYTES).drop("text")


def learnt_from(labels: DataFrame) -> DataFrame:
    """Labels that are not held out to measure the classifier."""
    return labels.where(~_held_out())


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, learnt_from(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.select("doc_id", _held_out().alias("held_out"), quality_score(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vocabulary pieces of every document with its next three segmentations, checked by decoding them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(docs, vocabulary_file(), n_best=SEGMENTATIONS)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), "score", "ids", "alternatives",
        F.sha2(decode_ids(encoded, vocabulary_file()), 256).alias("decoded_sha256"))


def document_token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual these matches are."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    byte_pairs = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = align_tokens(docs, byte_pairs, vocabulary_file()).select("doc_id", "n_a", "n_b", "n_groups", "n_links", groups, "links")
    return weigh_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def vocabulary_file() -> str:
    """The piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
