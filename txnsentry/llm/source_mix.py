"""Mixing sources of documents to target weights, by systematic sampling.

Every source gets a target in words.  Its documents stand in one row, shortest
first, and each is due the same number of copies: target over size of the source.
The running sum of these copies, moved by one random offset per source, crosses a
whole number now and then; the document under which it does is taken once for each.
Since neighbours in the row are about as long, the words taken come within about one
document of the target.

The rows are numbered without gathering a source: they are cut into ranges over all
sources, numbered within each range, and moved by the counts of the ranges before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnsentry.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"


def _saved(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _numbered(rows: DataFrame, group: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Place of each row within its group, from 0, for rows that ``range`` cuts in this order."""
    before = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy(*group, "range").agg(F.count(F.lit(1)).alias("here")).select(
        *group, "range", F.coalesce(F.sum("here").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy(*group, "range").orderBy(*order))
    return rows.withColumn("within", within).join(earlier, [*group, "range"]) \
        .withColumn(name, F.col("earlier") + F.col("within") - 1).drop("within", "earlier")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (``weight``, ``source_size``) with the ``target`` of each.

    Together they get ``share`` times all sizes, by weight.  No target exceeds ``most``
    times its source; what is cut off goes to the others by weight, until none is above.
    """
    limit = F.col("source_size") * F.lit(float(most))
    everything, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    total = share * float(everything or 0)
    level, limited = total / float(weights or 1), 0
    while True:
        # A level only rises as more sources reach their limit, so those at it stay there.
        above = F.col("weight") * F.lit(level) > limit
        count, taken, free = sources.agg(F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))).first()
        if count == limited:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))
        limited = count
        level = (total - float(taken)) / float(free) if free else float("inf")


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each row: ``id_col``, ``source_col``, ``size``, ``source_size``, ``target``, ``copies``.

    Sizes are in words.  Sources in the order of their names, null last, have the
    ``weights`` in turn.  ``share`` and ``most`` are explained at ``source_targets``.
    Null texts have size 0, are due copies like all others, and add no words; null is
    one source.  Rows that repeat an id count as rows of their own.  Equal input and
    ``seed`` give equal results.  An empty table gives none.
    """
    folder = new_work_dir(docs.sparkSession, "mix")
    source = F.struct(F.isnull(source_col).alias("unnamed"), F.coalesce(F.col(source_col), F.lit("")).alias("name"))
    sizes = _saved(docs.select(F.col(id_col).alias("id"), source.alias("source"), F.coalesce(
        F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), f"{folder}/sizes")
    order = ["size", F.xxhash64("id"), "id"]
    rows = _saved(sizes.repartitionByRange("source", *order).withColumn("range", F.spark_partition_id()), f"{folder}/ranges")

    sources = rows.groupBy("source").agg(F.min("range").alias("range"), F.sum("size").alias("source_size"))
    sources = _numbered(sources.withColumn("all", F.lit(0)), ["all"], ["source"], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sources = _saved(sources.select("source", "source_size", weight.alias("weight")), f"{folder}/sources")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    due = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = _saved(source_targets(sources, share, most).withColumn("due", due).withColumn("offset", offset), f"{folder}/targets")

    placed = _numbered(rows, ["source"], order, "place").join(sources, "source")
    crossed = F.floor((F.col("place") + 1) * F.col("due") + F.col("offset")) - F.floor(F.col("place") * F.col("due") + F.col("offset"))
    return placed.select(
        F.col("id").alias(id_col), F.when(~F.col("source.unnamed"), F.col("source.name")).alias(source_col), "size", "source_size",
        "target", F.least(crossed, F.ceil("due")).alias("copies"))


def emitted(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes, numbered from 1 in ``copies``."""
    return mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
