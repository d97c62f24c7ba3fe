"""The alert log: when each alert was raised and cleared, with the tables screened every night.

No night is screened again as a whole.  An account's debit statistics change only on
nights that bring it new debits, and its home state only with a delivery of its details.
These few stages of an account are joined to its transactions once, and each transaction
is judged against the stages that it has lived through; an alert runs from the first
stage in which it stands to the next in which it does not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnsentry.functions.exact import band_limits, cents
from txnsentry.functions.text import differs_ci_ai
from txnsentry.operators import validate as V
from txnsentry.operators.baseline import group_stats
from txnsentry.operators.skew import DEFAULT_TARGET_ROWS, salted_join
from txnsentry.plans.load import LoadResult, add_rows_beside, upsert_accounts
from txnsentry.schemas import REJECT_COLUMNS, TRANSACTION_KEY

LOG_COLUMNS = ["rule", "AccountNumber", "TransactionNumber", "raised", "cleared"]
RULES = ["amount", "location"]


def _stages(by_night: DataFrame, values: list[str], name: str) -> DataFrame:
    """One row per account with its stages in order; each lasts ``until`` the next one's night."""
    following = F.lead("night").over(Window.partitionBy("account_number").orderBy("night"))
    return by_night.withColumn("until", following).groupBy("account_number").agg(
        F.sort_array(F.collect_list(F.struct("night", "until", *values))).alias(name))


def debit_stages(txn: DataFrame, k: float) -> DataFrame:
    """The band of usual amounts, in cents, by all debits that an account had by each ``night`` that changed them."""
    upto = Window.partitionBy("account_number").orderBy("night").rowsBetween(Window.unboundedPreceding, 0)
    nightly = group_stats(txn, ["account_number", "night"]).where("n > 0")
    sums = [F.sum(c).over(upto).cast(kind).alias(c) for c, kind in (("n", "long"), ("S", "decimal(38,0)"), ("Q", "decimal(38,0)"))]
    low, high = band_limits(F.col("n"), F.col("S"), F.col("Q"), k)
    bands = nightly.select("account_number", "night", *sums).select("account_number", "night", low.alias("low"), high.alias("high"))
    return _stages(bands, ["low", "high"], "debits")


def state_stages(acct_lines: DataFrame, acct_store: DataFrame, first_night: Column) -> DataFrame:
    """The home state that an account had from each night on which its details were delivered."""
    stored = acct_store.select("account_number", "state", first_night.alias("night"), F.lit(0).alias("delivered"))
    lines = V.valid_account_lines(acct_lines).select(
        "account_number", "state", F.to_date("landed_at").alias("night"), F.lit(1).alias("delivered"), "landed_at", "file_name", "line_no")
    latest = F.struct("delivered", "landed_at", "file_name", "line_no")
    nightly = stored.unionByName(lines, allowMissingColumns=True).groupBy("account_number", "night").agg(
        F.max_by(F.struct("state"), latest).alias("known"))
    return _stages(nightly.select("account_number", "night", "known.state"), ["state"], "states")


def _marks(stages: str, since: Column, stands: Callable[[Column], Column]) -> Column:
    """Whether the alert stands in each stage that a transaction has lived through."""
    lived = F.filter(stages, lambda s: s["until"].isNull() | (s["until"] > since))
    return F.transform(lived, lambda s: F.struct(F.greatest(s["night"], since).alias("night"), F.coalesce(stands(s), F.lit(False)).alias("on")))


def _turns(marks: str) -> Column:
    """The marks at which the alert comes up or goes away."""
    return F.filter(marks, lambda m, i: m["on"] != F.coalesce(F.get(marks, i - 1)["on"], F.lit(False)))


def _runs(rule: str) -> Column:
    """One entry for each turn; those that are ``on`` begin an unbroken run of stages with the alert."""
    runs = F.transform(rule, lambda t, i: F.struct(
        F.lit(rule).alias("rule"), t["on"].alias("on"), t["night"].alias("raised"), F.get(rule, i + 1)["night"].alias("cleared")))
    return F.coalesce(runs, F.array())


def alert_intervals(txn: DataFrame, states: DataFrame, k: float = 2.0, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Both rules' alerts over time, for transactions with the ``night`` on which they were known first.

    ``states`` comes from ``state_stages``.  Accounts without details raise no alerts before
    these are delivered.  Busy accounts are split over several tasks.
    """
    accounts = states.join(debit_stages(txn, k), "account_number", "left")
    columns = ["account_number", "tran_number", "night", "merchant_state", "transaction_amount"]
    known = salted_join(txn.select(*columns), accounts, ["account_number"], ["tran_number"], target_rows=target_rows)
    # Columns of their own, as expressions would be worked out again for each stage.
    known = known.select("*", F.greatest("night", F.get("states", F.lit(0))["night"]).alias("since"),
                         cents(F.col("transaction_amount")).cast("long").alias("cents"))
    since, x = F.col("since"), F.col("cents")
    marks = known.select(
        "account_number", "tran_number",
        _marks("debits", since, lambda s: (x < s["low"]) | (x > s["high"])).alias("amount"),
        _marks("states", since, lambda s: differs_ci_ai(F.col("merchant_state"), s["state"])).alias("location"))
    turns = marks.select("account_number", "tran_number", *[_turns(rule).alias(rule) for rule in RULES])
    # An inner explode would be given a filter on the runs, which is pushed down and works out all marks again for each stage.
    runs = turns.select("account_number", "tran_number", F.explode_outer(F.concat(*[_runs(rule) for rule in RULES])).alias("run"))
    return runs.where("run.on").select(
        "run.rule", F.col("account_number").alias("AccountNumber"), F.col("tran_number").alias("TransactionNumber"), "run.raised", "run.cleared")


def write_alert_log(spark: SparkSession, txn_lines: DataFrame, acct_lines: DataFrame, txn_store: DataFrame, acct_store: DataFrame,
                    out_dir: str, k: float = 2.0) -> LoadResult:
    """Take in all deliveries and write the log of alerts over their nights.

    Under ``out_dir``: ``transactions_added`` (read together with the store), ``accounts``
    (the merged table), a quarantine for each feed, ``counts`` and ``alert_log``.  Without
    deliveries there are no nights and the log is empty.
    """
    nights = txn_lines.select(F.to_date("landed_at").alias("night")).union(acct_lines.select(F.to_date("landed_at")))
    first = F.lit(nights.agg(F.min("night")).first()[0]).cast("date")
    load = add_rows_beside(V.classify_transaction_lines(txn_lines), txn_store, TRANSACTION_KEY, ["landed_at"],
                           f"{out_dir}/transactions_added", f"{out_dir}/transactions_rejects", f"{out_dir}/counts")
    V.account_rejects(acct_lines).select(*REJECT_COLUMNS).write.parquet(f"{out_dir}/accounts_rejects")
    upsert_accounts(acct_lines, acct_store).write.parquet(f"{out_dir}/accounts")

    added = spark.read.parquet(load.table)
    txn = txn_store.withColumn("night", first).unionByName(added.withColumn("night", F.to_date("landed_at")).drop("landed_at"))
    log = alert_intervals(txn, state_stages(acct_lines, acct_store, first), k).where(first.isNotNull())
    log.write.parquet(f"{out_dir}/alert_log")
    return load
