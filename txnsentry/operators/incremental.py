"""Screening after a delivery is appended, touching only the accounts that changed.

An account's baseline covers its whole history, so a delivery can change the
alerts of exactly the accounts that received new rows.  Rescreening reads the
stored history of those accounts only (a semi-join on the touched set) and
recomputes their alerts; every other account's alerts stay as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.operators.rules import amount_outliers
from txnsentry.plans.load import append_transactions
from txnsentry.schemas import TRANSACTION_COLUMNS

KEY = ["AccountNumber", "TransactionNumber"]


def _touched(txn_lines: DataFrame, txn_store: DataFrame) -> tuple[DataFrame, DataFrame]:
    appended = append_transactions(txn_lines, txn_store).select(*TRANSACTION_COLUMNS)
    touched = appended.select("account_number").distinct()
    return appended, touched


def rescreen_touched_accounts(txn_lines: DataFrame, txn_store: DataFrame, accounts: DataFrame) -> DataFrame:
    """Amount alerts of the accounts that received new rows, on store plus appended rows."""
    appended, touched = _touched(txn_lines, txn_store)
    history = txn_store.select(*TRANSACTION_COLUMNS).join(touched, "account_number", "left_semi")
    return amount_outliers(history.unionByName(appended), accounts)


def alert_changes_after_append(txn_lines: DataFrame, txn_store: DataFrame, accounts: DataFrame) -> DataFrame:
    """Amount alerts a delivery creates ('new') or clears ('cleared')."""
    appended, touched = _touched(txn_lines, txn_store)
    history = txn_store.select(*TRANSACTION_COLUMNS).join(touched, "account_number", "left_semi")
    before = amount_outliers(history, accounts).select(*KEY, F.lit(True).alias("_before"))
    after = amount_outliers(history.unionByName(appended), accounts).select(*KEY, F.lit(True).alias("_after"))
    both = before.join(after, KEY, "full_outer")
    return (both.where(F.col("_before").isNull() | F.col("_after").isNull())
            .select(*KEY, F.when(F.col("_before").isNull(), "new").otherwise("cleared").alias("change")))
