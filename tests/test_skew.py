"""Results stay exact when one account holds a third of all rows and one key arrives many times.

The tables here are built by the test; all values are made up.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F
from txnsentry.operators import validate as V
from txnsentry.oracles import ORACLE_SQL
from txnsentry.session import new_work_dir
from tests.helpers import assert_same_rows, rows_of, sql_rows


@pytest.fixture(scope="module")
def skewed_tables(spark):
    folder = new_work_dir(spark, "skewed")
    n = 30_000
    ids = spark.range(n)
    hot = F.col("id") % 3 == 0
    account = F.when(hot, F.lit(1)).otherwise(F.col("id") % 97 + 2).cast("long")
    ts = (F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz")
          + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), ((F.col("id") * 7919) % (86400 * 30)).cast("decimal(18,6)")))
    states = F.array(*[F.lit(s) for s in ["TX", "NJ", "tx", "X ", "CA"]])
    txn = ids.select(
        account.alias("account_number"),
        F.when(F.col("id") % 101 == 0, F.lit(None)).otherwise(ts).alias("transaction_datetime"),
        ((F.col("id") * 37) % 20000 / 100 + F.when(F.col("id") % 211 == 0, 900).otherwise(0))
        .cast("decimal(10,2)").alias("transaction_amount"),
        F.when(F.col("id") % 50 == 0, "deposit").otherwise("debit").alias("transaction_type"),
        F.to_date(ts).alias("post_date"),
        F.lpad((F.col("id") % 40).cast("string"), 6, "0").alias("merchant_number"),
        F.concat(F.lit("SHOP"), (F.col("id") % 7).cast("string")).alias("merchant_name"),
        F.element_at(states, (F.col("id") % 5 + 1).cast("int")).alias("merchant_state"),
        (5000 + F.col("id") % 9).cast("int").alias("merchant_category"),
        F.col("id").cast("int").alias("tran_number"))
    txn.write.parquet(f"{folder}/txn_store.parquet")
    accounts = spark.range(1, 100).select(
        F.concat(F.lit("Holder "), F.col("id").cast("string")).alias("name"),
        *[F.lit("").alias(c) for c in ["street_address", "unit", "city"]],
        F.when(F.col("id") == 5, F.lit(None)).otherwise(F.lit("TX")).alias("state"),
        *[F.lit("").alias(c) for c in ["zip", "dob", "ssn", "email_address", "mobile_number"]],
        F.col("id").alias("account_number"))
    accounts.write.parquet(f"{folder}/acct_store.parquet")
    spark.createDataFrame([(1, 1, 1, dt.datetime(2026, 2, 1), "app", "confirmed")],
                          "case_id long, account_number long, tran_number int, opened_at timestamp_ntz, "
                          "channel string, outcome string").write.parquet(f"{folder}/fraud_cases.parquet")
    return folder


def test_key_delivered_many_times_keeps_the_first(spark):
    header = ("f", 1, "h", dt.datetime(2026, 1, 1))
    copies = [(f"file{i:04d}", 2, f"7,01022026 10:00:00,{i}.00-,1022026,88,SHOP TXUS,5411,1",
               dt.datetime(2026, 1, 2) + dt.timedelta(minutes=i)) for i in range(3000)]
    headers = [(f"file{i:04d}", 1, "h", dt.datetime(2026, 1, 2) + dt.timedelta(minutes=i)) for i in range(3000)]
    lines = spark.createDataFrame([header, *headers, *copies],
                                  "file_name string, line_no int, line string, landed_at timestamp_ntz")
    loaded = V.load_transactions(lines).collect()
    assert len(loaded) == 1 and str(loaded[0]["transaction_amount"]) == "0.00"
    reasons = V.transaction_rejects(lines).groupBy("reject_reason").count().collect()
    assert {r["reject_reason"]: r["count"] for r in reasons} == {"duplicate_key": 2999}


def test_hot_account_is_split_and_results_stay_exact(spark, skewed_tables):
    from txnsentry.operators import rules as R
    from txnsentry.operators.skew import hot_keys
    from txnsentry.sources import tables as TB
    txn, acct = TB.txn_store(spark, skewed_tables), TB.acct_store(spark, skewed_tables)
    hot = {r["account_number"]: r["_salts"] for r in hot_keys(txn, ["account_number"], 1000).collect()}
    assert hot == {1: 10}
    con = duckdb.connect()
    for t in ["txn_store", "acct_store"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{skewed_tables}/{t}.parquet/*.parquet')")
    assert_same_rows(rows_of(R.amount_outliers(txn, acct, target_rows=1000)),
                     sql_rows(con, ORACLE_SQL["amount_outliers"]))
    assert_same_rows(rows_of(R.location_mismatches(txn, acct, target_rows=1000)),
                     sql_rows(con, ORACLE_SQL["location_mismatches"]))
