"""The two screening rules and their direct variants.

Amount rule: a transaction (debit or deposit) is flagged when its amount lies
strictly more than ``k`` (default 2) population standard deviations from the
mean of its account's debits over all history, decided exactly in cents.
Accounts without debits flag nothing; transactions of accounts without an
account row are dropped.

Location rule: a transaction is flagged when its merchant state differs from
the account's home state, ignoring case and accents only.  A null home state
flags nothing; an empty one differs from every merchant state.

Plan shape of the amount rule: debit scan (filter pushed to Parquet) ->
partial aggregate -> shuffle on account -> final aggregate -> join to the
transactions -> band filter -> join to accounts.  Accounts are joined after
the filter, when only alerts remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.exact import cents, outside_band
from txnsentry.functions.text import differs_ci_ai
from txnsentry.operators.baseline import group_stats
from txnsentry.operators.skew import DEFAULT_TARGET_ROWS, hot_from_counts, salted_join

AMOUNT_COLUMNS = ["Name", "AccountNumber", "TransactionNumber", "Merchant", "TransactionAmount"]
LOCATION_COLUMNS = ["Name", "AccountNumber", "TransactionNumber", "ExpectedState", "ActualState"]


def _flag_with_hot(txn: DataFrame, k: float, keys: list[str], extra: list[str] | None,
                   target_rows: int) -> tuple[DataFrame, DataFrame]:
    cols = list(dict.fromkeys([*keys, "account_number", "tran_number", "transaction_amount",
                               "merchant_name", *(extra or [])]))
    counted = group_stats(txn, keys)
    hot = hot_from_counts(counted, keys, "_rows", target_rows)
    stats = counted.where(F.col("n") > 0).drop("_rows")
    scored = salted_join(txn.select(*cols), stats, keys, ["tran_number"], "inner", target_rows, hot)
    band = outside_band(cents(F.col("transaction_amount")), F.col("n"), F.col("S"), F.col("Q"), k)
    return scored.where(band), hot


def flag_amount_outliers(txn: DataFrame, k: float = 2.0, keys: list[str] | None = None,
                         extra: list[str] | None = None,
                         target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Transactions outside the band of their group's debits, before any account join.

    Returns ``account_number``, ``tran_number``, ``transaction_amount``,
    ``merchant_name`` plus ``extra`` columns and the baseline terms.  One
    aggregate gives the baseline and each group's row count; the baseline
    joins back with hot groups split (``operators.skew``).
    """
    flagged, _ = _flag_with_hot(txn, k, keys or ["account_number"], extra, target_rows)
    return flagged


def amount_outliers(txn: DataFrame, accounts: DataFrame, k: float = 2.0,
                    extra: list[str] | None = None, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Amount rule with the holder's name: ``Name, AccountNumber, TransactionNumber, Merchant, TransactionAmount``."""
    flagged, hot = _flag_with_hot(txn, k, ["account_number"], extra, target_rows)
    names = accounts.select("account_number", F.col("name"))
    return salted_join(flagged, names, ["account_number"], ["tran_number"], "inner", target_rows, hot).select(
        F.col("name").alias("Name"),
        F.col("account_number").alias("AccountNumber"),
        F.col("tran_number").alias("TransactionNumber"),
        F.col("merchant_name").alias("Merchant"),
        F.col("transaction_amount").alias("TransactionAmount"),
        *(extra or []))


def location_flagged(txn: DataFrame, accounts: DataFrame, extra: list[str] | None = None,
                     target_rows: int = DEFAULT_TARGET_ROWS, rows: int | None = None) -> DataFrame:
    """Transactions joined to their account whose merchant state differs from the home state.

    The account join splits hot accounts (``operators.skew``).  Where the number of
    transactions is known (``rows``) and no more than one task should handle, there are none.
    """
    cols = list(dict.fromkeys(["account_number", "tran_number", "merchant_state", *(extra or [])]))
    homes = accounts.select("account_number", "name", "state")
    if rows is not None and rows <= target_rows:
        joined = txn.select(*cols).join(homes, "account_number")
    else:
        joined = salted_join(txn.select(*cols), homes, ["account_number"], ["tran_number"], "inner", target_rows)
    return joined.where(differs_ci_ai(F.col("merchant_state"), F.col("state")))


def location_mismatches(txn: DataFrame, accounts: DataFrame, extra: list[str] | None = None,
                        target_rows: int = DEFAULT_TARGET_ROWS, rows: int | None = None) -> DataFrame:
    """Location rule as run: ``Name, AccountNumber, TransactionNumber, ExpectedState, ActualState``."""
    return location_flagged(txn, accounts, extra, target_rows, rows).select(
        F.col("name").alias("Name"),
        F.col("account_number").alias("AccountNumber"),
        F.col("tran_number").alias("TransactionNumber"),
        F.col("state").alias("ExpectedState"),
        F.col("merchant_state").alias("ActualState"),
        *(extra or []))


def location_mismatch_amounts(txn: DataFrame, accounts: DataFrame) -> DataFrame:
    """Location rule as documented: the merchant's state under ``Merchant``, plus the amount."""
    return location_flagged(txn, accounts, ["transaction_amount"]).select(
        F.col("name").alias("Name"),
        F.col("account_number").alias("AccountNumber"),
        F.col("tran_number").alias("TransactionNumber"),
        F.col("merchant_state").alias("Merchant"),
        F.col("transaction_amount").alias("TransactionAmount"))


def sigma_sweep(txn: DataFrame, ks: tuple[float, ...] = (1.5, 2.0, 2.5, 3.0)) -> DataFrame:
    """Flag counts of the amount rule (no account join) at several multipliers.

    One scoring pass evaluates every multiplier; counts are reduced per account
    first, then globally.
    """
    counted = group_stats(txn, ["account_number"])
    hot = hot_from_counts(counted, ["account_number"], "_rows")
    stats = counted.where(F.col("n") > 0).drop("_rows")
    scored = salted_join(txn.select("account_number", "tran_number", "transaction_amount"), stats,
                         ["account_number"], ["tran_number"], hot=hot)
    x = cents(F.col("transaction_amount"))
    per_account = scored.groupBy("account_number").agg(*[
        F.count_if(outside_band(x, F.col("n"), F.col("S"), F.col("Q"), k)).alias(f"f{i}")
        for i, k in enumerate(ks)])
    totals = per_account.agg(*[
        expr for i in range(len(ks))
        for expr in (F.sum(f"f{i}").alias(f"flagged{i}"), F.count_if(F.col(f"f{i}") > 0).alias(f"accounts{i}"))])
    rows = ", ".join(f"CAST({k} AS DOUBLE), flagged{i}, accounts{i}" for i, k in enumerate(ks))
    return totals.selectExpr(f"stack({len(ks)}, {rows}) AS (k, flagged, accounts)") \
        .select(F.col("k"), F.coalesce(F.col("flagged"), F.lit(0)).cast("long").alias("flagged"),
                F.col("accounts").cast("long").alias("accounts"))


# Reference SQL for the rules over stored tables (DuckDB dialect), in cents with
# 128-bit integers so the band test is exact.
AMOUNT_OUTLIERS_SQL = """
WITH b AS (
  SELECT account_number, count(*)::HUGEINT AS n,
         sum(CAST(transaction_amount * 100 AS HUGEINT)) AS s,
         sum(CAST(transaction_amount * 100 AS HUGEINT) * CAST(transaction_amount * 100 AS HUGEINT)) AS q
  FROM txn_store WHERE transaction_type = 'debit' GROUP BY account_number)
SELECT a.name AS Name, t.account_number AS AccountNumber, t.tran_number AS TransactionNumber,
       t.merchant_name AS Merchant, t.transaction_amount AS TransactionAmount
FROM txn_store t JOIN b ON t.account_number = b.account_number
JOIN acct_store a ON a.account_number = t.account_number
WHERE (b.n * CAST(t.transaction_amount * 100 AS HUGEINT) - b.s) * (b.n * CAST(t.transaction_amount * 100 AS HUGEINT) - b.s)
      > 4 * (b.n * b.q - b.s * b.s)
"""

LOCATION_MISMATCHES_SQL = """
SELECT a.name AS Name, t.account_number AS AccountNumber, t.tran_number AS TransactionNumber,
       a.state AS ExpectedState, t.merchant_state AS ActualState
FROM txn_store t JOIN acct_store a ON a.account_number = t.account_number
WHERE lower(strip_accents(t.merchant_state)) <> lower(strip_accents(a.state))
"""

LOCATION_MISMATCH_AMOUNTS_SQL = """
SELECT a.name AS Name, t.account_number AS AccountNumber, t.tran_number AS TransactionNumber,
       t.merchant_state AS Merchant, t.transaction_amount AS TransactionAmount
FROM txn_store t JOIN acct_store a ON a.account_number = t.account_number
WHERE lower(strip_accents(t.merchant_state)) <> lower(strip_accents(a.state))
"""

SIGMA_SWEEP_SQL = """
WITH b AS (
  SELECT account_number, count(*)::HUGEINT AS n,
         sum(CAST(transaction_amount * 100 AS HUGEINT)) AS s,
         sum(CAST(transaction_amount * 100 AS HUGEINT) * CAST(transaction_amount * 100 AS HUGEINT)) AS q
  FROM txn_store WHERE transaction_type = 'debit' GROUP BY account_number),
t AS (
  SELECT t.account_number, (b.n * CAST(t.transaction_amount * 100 AS HUGEINT) - b.s) AS d,
         (b.n * b.q - b.s * b.s) AS v
  FROM txn_store t JOIN b USING (account_number)),
k AS (SELECT * FROM (VALUES (1.5, 3, 2), (2.0, 2, 1), (2.5, 5, 2), (3.0, 3, 1)) AS k(k, p, q))
SELECT CAST(k.k AS DOUBLE) AS k,
       count(*) FILTER (WHERE k.q * k.q * t.d * t.d > k.p * k.p * t.v) AS flagged,
       count(DISTINCT t.account_number) FILTER (WHERE k.q * k.q * t.d * t.d > k.p * k.p * t.v) AS accounts
FROM k CROSS JOIN t GROUP BY k.k
"""
