"""From raw documents to pieces of a vocabulary that a language model can be trained on.

Low quality goes first, then near copies, then documents that give away
benchmark items; what remains is encoded.  Each stage is written to the shared
checkpoint folder before the next one reads it, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnsentry.llm.near_copies import drop_near_copies
from txnsentry.llm.neighbour_votes import fit_quality, quality_score
from txnsentry.llm.phrase_index import drop_contaminated
from txnsentry.llm.piece_lattice import encode_texts
from txnsentry.llm.queries import SEGMENTATIONS, learnt_from, vocabulary_file
from txnsentry.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose most similar labelled documents are mostly good."""
    model = fit_quality(docs, learnt_from(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.where(quality_score(docs, model) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no considerable part of a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Vocabulary pieces of each document, with its next best segmentations."""
    return encode_texts(docs, vocabulary_file(), n_best=SEGMENTATIONS)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark passages", keep_uncontaminated),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
