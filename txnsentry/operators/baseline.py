"""Per-group debit baselines in exact cents.

A baseline is one aggregate (partial aggregation before the shuffle, so a busy
account costs no more than a quiet one) joined back to the transactions on
its key.  Adaptive execution broadcasts the baseline when its measured size is
small and splits skewed join partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.exact import WIDE, cents, cents_squared


def is_debit() -> Column:
    return F.col("transaction_type") == "debit"


def is_deposit() -> Column:
    return F.col("transaction_type") == "deposit"


def debit_stats(txn: DataFrame, keys: list[str] | None = None, debits_only: Column | None = None) -> DataFrame:
    """``keys`` + ``n`` (debit count), ``S`` (sum in cents), ``Q`` (sum of squares in cents).

    Only groups with at least one debit appear.
    """
    keys = keys or ["account_number"]
    debits = txn.where(is_debit() if debits_only is None else debits_only)
    return debits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(cents(F.col("transaction_amount"))).cast(WIDE).alias("S"),
        F.sum(cents_squared(F.col("transaction_amount"))).cast(WIDE).alias("Q"),
    )


def group_stats(txn: DataFrame, keys: list[str]) -> DataFrame:
    """``debit_stats`` plus ``_rows``, the count of all the group's transactions.

    One pass over all rows gives both the baseline and the row counts that
    decide which groups are too large for one task.
    """
    debit = is_debit()
    x = cents(F.col("transaction_amount"))
    return txn.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(debit).alias("n"),
        F.sum(F.when(debit, x)).cast(WIDE).alias("S"),
        F.sum(F.when(debit, cents_squared(F.col("transaction_amount")))).cast(WIDE).alias("Q"))


def account_debit_baseline(txn: DataFrame) -> DataFrame:
    """Count, exact sum, mean and population deviation of each account's debits."""
    stats = txn.where(is_debit()).groupBy("account_number").agg(
        F.count(F.lit(1)).alias("debit_count"),
        F.sum("transaction_amount").alias("debit_sum"),
        F.sum(cents(F.col("transaction_amount"))).cast(WIDE).alias("S"),
        F.sum(cents_squared(F.col("transaction_amount"))).cast(WIDE).alias("Q"),
    )
    n = F.col("debit_count")
    spread = (n.cast(WIDE) * F.col("Q") - F.col("S") * F.col("S")).cast(WIDE)
    return stats.select(
        "account_number", "debit_count",
        F.col("debit_sum").cast("decimal(20,2)").alias("debit_sum"),
        (F.col("debit_sum").cast("double") / n).alias("mean"),
        (F.sqrt(spread.cast("double")) / n / F.lit(100.0)).alias("stddev_pop"),
    )


ACCOUNT_DEBIT_BASELINE_SQL = """
SELECT account_number,
       count(*) AS debit_count,
       CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS debit_sum,
       CAST(sum(transaction_amount) AS DOUBLE) / count(*) AS mean,
       stddev_pop(CAST(transaction_amount AS DOUBLE)) AS stddev_pop
FROM txn_store
WHERE transaction_type = 'debit'
GROUP BY account_number
"""
