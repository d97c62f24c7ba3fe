"""Joins that split hot keys.

A join of many rows per key (transactions) to one row per key (a baseline or
an account) sends all rows of a key to one task.  Keys holding more than
``target_rows`` rows are *hot*: their big-side rows are spread over
``ceil(rows / target_rows)`` salts by a hash of another column, and only their
small-side row is replicated once per salt.  Every other key joins as usual
(salt 0).

The hot-key table has at most ``total_rows / target_rows`` rows, a bound that
does not grow with the number of keys, so it is broadcast to both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key a single task should handle before the key is split.
DEFAULT_TARGET_ROWS = 2_000_000


def hot_from_counts(counts: DataFrame, key: list[str], rows_col: str,
                    target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Keys whose ``rows_col`` exceeds ``target_rows``, with their number of salts."""
    return counts.where(F.col(rows_col) > target_rows).select(
        *key, F.ceil(F.col(rows_col) / F.lit(target_rows)).cast("int").alias("_salts"))


def hot_keys(big: DataFrame, key: list[str], target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Keys with more than ``target_rows`` rows in ``big``, with their number of salts."""
    counts = big.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    return hot_from_counts(counts, key, "_rows", target_rows)


def salted_join(big: DataFrame, small: DataFrame, key: list[str], spread_by: list[str],
                how: str = "inner", target_rows: int = DEFAULT_TARGET_ROWS,
                hot: DataFrame | None = None) -> DataFrame:
    """Join ``big`` to ``small`` (one row per key) on ``key``, splitting hot keys.

    ``spread_by`` names big-side columns whose hash picks a hot row's salt.
    ``hot`` may pass a hot-key table already known (for instance from an
    aggregate that counted the rows); otherwise the big side is counted.
    Supports inner and left joins (``big`` on the left).
    """
    hot = F.broadcast(hot if hot is not None else hot_keys(big, key, target_rows))
    salted_big = big.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(*spread_by), F.col("_salts")))).drop("_salts")
    salted_small = small.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))).drop("_salts")
    return salted_big.join(salted_small, [*key, "_salt"], how).drop("_salt")
