"""Re-screening after a delivery: take it in, then replace only the touched accounts' alerts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txnsentry.operators import validate as V
from txnsentry.operators.rules import amount_outliers
from txnsentry.plans import storage
from txnsentry.plans.load import LoadResult, add_rows_beside, replace_table
from txnsentry.schemas import TRANSACTION_KEY


@dataclass
class RescreenResult:
    load: LoadResult
    alerts: str


def rescreen_after_delivery(spark: SparkSession, txn_lines: DataFrame, store_path: str, accounts: DataFrame,
                            alerts_path: str, work_dir: str, k: float = 2.0) -> RescreenResult:
    """Take in a delivery, then rewrite the amount alerts of the accounts it touched.

    New rows go to ``appended`` under ``work_dir``, which is read together with the
    store; the store stays as it is.  The alert table keeps every other account's rows as they were; the touched
    accounts' alerts are recomputed over their whole stored history (which now
    includes the new debits) and replace their old rows.
    """
    load = add_rows_beside(V.classify_transaction_lines(txn_lines), spark.read.parquet(store_path), TRANSACTION_KEY, [],
                           f"{work_dir}/appended", f"{work_dir}/quarantine", f"{work_dir}/counts")
    touched = spark.read.parquet(f"{work_dir}/appended").select("account_number").distinct()
    history = spark.read.parquet(store_path, f"{work_dir}/appended").join(touched, "account_number", "left_semi")
    fresh = amount_outliers(history, accounts, k)
    if storage.exists(spark, alerts_path):
        kept = spark.read.parquet(alerts_path).join(
            touched.withColumnRenamed("account_number", "AccountNumber"), "AccountNumber", "left_anti")
        fresh = kept.select(*fresh.columns).unionByName(fresh)
    replace_table(spark, fresh, alerts_path)
    return RescreenResult(load, alerts_path)
