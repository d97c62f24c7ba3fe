"""Account history (type-2 versions) and the location rule as of arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.text import differs_ci_ai
from txnsentry.operators import validate as V
from txnsentry.operators.ordered import latest_known, neighbour, prefix_sums
from txnsentry.operators.rules import amount_outliers
from txnsentry.schemas import ACCOUNT_COLUMNS

HISTORY_COLUMNS = ["name", "street_address", "city", "state", "zip"]


def account_history(acct_store: DataFrame, acct_lines: DataFrame) -> DataFrame:
    """Every version of each account: the stored row first, then each delivered change.

    A delivered valid line starts a new version when any mapped column differs
    (null-safe) from the version before it; identical re-sends add nothing.
    ``valid_from`` is null for the stored row, else the line's ``landed_at``;
    ``valid_to`` is the next version's ``valid_from``.

    Candidates are ordered per account and split into landing-day buckets, so
    an account delivered very many times is never gathered in one task: the
    previous candidate, the version count and the next version are each found
    within a bucket plus one carried row per bucket.
    """
    cols = [c for c in ACCOUNT_COLUMNS if c != "account_number"]
    stored = acct_store.select(
        "account_number", *cols, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(0).alias("_src"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"))
    delivered = V.valid_account_lines(acct_lines).select(
        "account_number", *cols, F.col("landed_at").alias("valid_from"),
        F.lit(1).alias("_src"), "file_name", "line_no")
    order = ["_src", "valid_from", "file_name", "line_no"]
    candidates = stored.unionByName(delivered).select(
        "*", F.struct(*cols).alias("_content"),
        F.coalesce(F.to_date("valid_from"), F.lit("0001-01-01").cast("date")).alias("_bucket"))
    with_prev = neighbour(candidates, "_content", order=order)
    versions = with_prev.where(F.col("_neighbour").isNull() | ~F.col("_neighbour").eqNullSafe(F.col("_content"))) \
        .drop("_neighbour")
    numbered = prefix_sums(versions, {"version": F.lit(1)}, inclusive=True, order=order)
    with_next = neighbour(numbered, "valid_from", following=True, order=order)
    return with_next.select(
        "account_number", F.col("version").cast("int").alias("version"), "valid_from",
        F.col("_neighbour").alias("valid_to"),
        F.col("_neighbour").isNull().alias("is_current"),
        *HISTORY_COLUMNS)


def location_mismatches_asof(txn_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Location rule against the account version valid when each transaction landed.

    Versions and arrivals form one timeline per account (a version counts from
    its ``valid_from``, before arrivals at the same instant; the stored
    version from the start).  Each arrival takes the latest version at or
    before it -- an as-of lookup that never pairs an arrival with every
    version of its account.  Arrivals with no version yet are dropped.
    """
    arrivals = V.accepted_transactions(V.classify_transaction_lines(txn_lines), ["landed_at"]) \
        .select("account_number", F.col("landed_at").alias("_time"), F.lit(1).alias("_kind"),
                F.lit(None).cast("int").alias("_version"), "tran_number", "merchant_state",
                F.lit(None).cast("struct<version:int,state:string>").alias("_state"))
    versions = history.select(
        "account_number", F.col("valid_from").alias("_time"), F.lit(0).alias("_kind"),
        F.col("version").alias("_version"), F.lit(None).cast("int").alias("tran_number"),
        F.lit(None).cast("string").alias("merchant_state"),
        F.struct(F.col("version").cast("int").alias("version"), "state").alias("_state"))
    timeline = arrivals.unionByName(versions).withColumn(
        "_bucket", F.coalesce(F.to_date("_time"), F.lit("0001-01-01").cast("date")))
    known = latest_known(timeline, "_state", order=["_time", "_kind", "_version"])
    matched = known.where((F.col("_kind") == 1) & F.col("_known").isNotNull())
    return (matched.where(differs_ci_ai(F.col("merchant_state"), F.col("_known.state")))
            .select(F.col("account_number").alias("AccountNumber"),
                    F.col("tran_number").alias("TransactionNumber"),
                    F.col("_known.version").alias("version"),
                    F.col("_known.state").alias("ExpectedState"), F.col("merchant_state").alias("ActualState")))


def takeover_suspects(txn: DataFrame, accounts: DataFrame, history: DataFrame, max_days: int = 30) -> DataFrame:
    """Amount alerts at most ``max_days`` after the account holder's details were changed.

    ``history`` holds the versions of ``account_history``; the first one of an account is
    no change.  Alerts and changes form one timeline per account, so each alert finds the
    latest change at or before it without being paired with all of them.
    """
    flagged = amount_outliers(txn, accounts, extra=["transaction_datetime"]).where(F.col("transaction_datetime").isNotNull())
    alerts = flagged.select(
        F.col("AccountNumber").alias("account_number"), F.col("transaction_datetime").alias("_time"), F.lit(1).alias("_kind"),
        F.col("TransactionNumber").alias("tran_number"), F.col("TransactionAmount").alias("transaction_amount"),
        F.lit(None).cast("struct<version: int, changed_at: timestamp_ntz>").alias("_change"))
    changes = history.where("version > 1").select(
        "account_number", F.col("valid_from").alias("_time"), F.lit(0).alias("_kind"), F.col("version").alias("tran_number"),
        F.lit(None).cast("decimal(10,2)").alias("transaction_amount"), F.struct("version", F.col("valid_from").alias("changed_at")).alias("_change"))
    timeline = alerts.unionByName(changes).withColumn("_bucket", F.to_date("_time"))
    known = latest_known(timeline, "_change", order=["_time", "_kind", "tran_number"])
    soon = F.col("_time") <= F.col("_known.changed_at") + F.make_dt_interval(F.lit(max_days))
    return known.where((F.col("_kind") == 1) & soon).select(
        "account_number", "tran_number", F.col("_time").alias("transaction_datetime"), "transaction_amount", "_known.version", "_known.changed_at")
