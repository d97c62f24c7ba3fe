"""Properties of the amount rule and the loader that must hold on any data."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnsentry.operators import rules as R
from txnsentry.operators import validate as V
from txnsentry.sources import tables as TB


def _keys(df):
    return {(r[0], r[1]) for r in df.select("AccountNumber", "TransactionNumber").collect()}


def test_amount_rule_ignores_shift_scale_and_partitioning(spark, sf001):
    txn, acct = TB.txn_store(spark, sf001), TB.acct_store(spark, sf001)
    base = _keys(R.amount_outliers(txn, acct))
    shifted = txn.withColumn("transaction_amount", (F.col("transaction_amount") + F.lit(1000)).cast("decimal(10,2)"))
    scaled = txn.withColumn("transaction_amount", (F.col("transaction_amount") * F.lit(3)).cast("decimal(10,2)"))
    assert _keys(R.amount_outliers(shifted, acct)) == base
    assert _keys(R.amount_outliers(scaled, acct)) == base
    assert _keys(R.amount_outliers(txn.repartition(13), acct.repartition(3))) == base


def test_small_or_constant_accounts_never_flag_a_debit(spark, sf001):
    txn, acct = TB.txn_store(spark, sf001), TB.acct_store(spark, sf001)
    per_account = txn.where(F.col("transaction_type") == "debit").groupBy("account_number").agg(
        F.count(F.lit(1)).alias("debits"), F.countDistinct("transaction_amount").alias("amounts"))
    quiet = {r[0] for r in per_account.where((F.col("debits") <= 5) | (F.col("amounts") == 1)).collect()}
    flagged = R.amount_outliers(txn, acct, extra=["transaction_type"]).where(F.col("transaction_type") == "debit")
    assert not {r[0] for r in flagged.select("AccountNumber").collect()} & quiet


def test_accepted_and_rejected_lines_partition_the_feed(spark, sf001):
    lines = TB.txn_lines(spark, sf001)
    classified = V.classify_transaction_lines(lines)
    body = lines.where(F.col("line_no") != 1).count()
    accepted = classified.where(F.col("reject_reason").isNull()).count()
    rejected = classified.where(F.col("reject_reason").isNotNull()).count()
    assert accepted + rejected == body == classified.count()
    assert V.load_transactions(lines).select("account_number", "tran_number").distinct().count() == accepted
