"""The whole screening run: load both feeds, run both rules, write both reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators.rules import amount_outliers, location_mismatches
from txnsentry.plans import storage
from txnsentry.plans.load import LoadResult, load_account_table, load_transaction_table
from txnsentry.schemas import LINE_SCHEMA
from txnsentry.sinks.report import amount_report_lines, location_report_lines, write_report


@dataclass
class ScreeningOutputs:
    transactions: LoadResult
    accounts: LoadResult
    amount_report: str
    location_report: str
    alerts: DataFrame


def screening_run(spark: SparkSession, txn_lines_path: str, acct_lines_path: str, out_dir: str,
                  k: float = 2.0, width: int = 30) -> ScreeningOutputs:
    """Load both raw line tables, screen the loaded tables and write the two reports.

    Inputs are checked before anything is written.  Output folders under
    ``out_dir``: ``transactions``, ``accounts``, ``transactions_rejects``,
    ``accounts_rejects``, ``amount_alerts``, ``location_alerts``,
    ``amount_report``, ``location_report``.  Each rule runs once; the reports and
    ``alerts`` (one row per rule and flagged transaction) read what it wrote.
    """
    storage.require_inputs(spark, txn_lines_path, acct_lines_path)
    txn_lines = spark.read.schema(LINE_SCHEMA).parquet(txn_lines_path)
    acct_lines = spark.read.schema(LINE_SCHEMA).parquet(acct_lines_path)
    txn_load = load_transaction_table(txn_lines, f"{out_dir}/transactions", f"{out_dir}/transactions_rejects")
    acct_load = load_account_table(acct_lines, f"{out_dir}/accounts", f"{out_dir}/accounts_rejects")
    txn = spark.read.parquet(txn_load.table)
    accounts = spark.read.parquet(acct_load.table)
    amount_outliers(txn, accounts, k).write.parquet(f"{out_dir}/amount_alerts")
    location_mismatches(txn, accounts).write.parquet(f"{out_dir}/location_alerts")
    amount = spark.read.parquet(f"{out_dir}/amount_alerts")
    location = spark.read.parquet(f"{out_dir}/location_alerts")
    write_report(amount_report_lines(amount, width), f"{out_dir}/amount_report")
    write_report(location_report_lines(location, width), f"{out_dir}/location_report")
    alerts = amount.select(F.lit("amount").alias("rule"), "AccountNumber", "TransactionNumber", "Name") \
        .unionByName(location.select(F.lit("location").alias("rule"), "AccountNumber",
                                     "TransactionNumber", "Name"))
    return ScreeningOutputs(txn_load, acct_load, f"{out_dir}/amount_report",
                            f"{out_dir}/location_report", alerts)
