"""Validation and first-wins de-duplication of the raw feeds.

Every non-header line gets exactly one outcome: accepted, or rejected with the
first reason that applies.  A valid line whose key was already taken by an
earlier valid line (by ``landed_at``, ``file_name``, ``line_no``) is rejected
as ``duplicate_key``; an invalid line never claims a key.

De-duplication is an aggregate of the earliest valid line of each repeated key,
joined back to the lines.  Few keys repeat, so the lines themselves usually stay
where they are; where they must move, keys delivered very many times have been
dealt with before and are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnsentry.functions import cleanse as C
from txnsentry.operators.skew import DEFAULT_TARGET_ROWS
from txnsentry.schemas import ACCOUNT_COLUMNS, DELIVERY_ORDER, TRANSACTION_COLUMNS
from txnsentry.sources.lines import account_fields, transaction_fields

TXN_REASONS = ["field_count", "too_long", "bad_integer", "bad_datetime", "bad_amount",
               "bad_post_date", "bad_descriptor", "duplicate_key"]
ACCT_REASONS = ["field_count", "too_long", "bad_integer", "duplicate_key"]


def _too_long(line: Column, fields: Column) -> Column:
    """A field over the text limit; only lines longer than the limit can hold one."""
    return F.when(F.length(line) > C.MAX_TEXT,
                  F.exists(fields, lambda x: F.length(x) > C.MAX_TEXT)).otherwise(F.lit(False))


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def mark_duplicates(checked: DataFrame, key: list[str], target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add ``reject_reason``: the first check failure, else 'duplicate_key' for later copies.

    The earliest valid line of each key with several is found with an aggregate
    (combined map-side) and joined back on the key.  Invalid lines claim no key.
    Keys with more than ``target_rows`` valid lines are few enough to broadcast;
    their lines then get a key of their own for the join with all other keys.

    The join runs on the key with nulls replaced by a number of the line's own,
    outside the range of keys, so lines that cannot be parsed spread over all
    tasks.  It also leaves the optimizer no "key is not null" filter to push below
    the parsing projection, where it would parse every line a second time.
    """
    valid = F.col("_check").isNull()
    order = F.struct(*DELIVERY_ORDER)
    join_key = [f"_jk{i}" for i in range(len(key))]
    keyed = checked.select("*", *[F.coalesce(F.col(k).cast("long"), _no_key()).alias(j)
                                  for k, j in zip(key, join_key)])
    firsts = keyed.groupBy(*join_key).agg(F.min(F.when(valid, order)).alias("_first"), F.count_if(valid).alias("_copies")) \
        .where(F.col("_copies") > 1)
    busy = F.broadcast(firsts.where(F.col("_copies") > target_rows).select(*join_key, F.col("_first").alias("_busy_first")))
    others = firsts.where(F.col("_copies") <= target_rows).drop("_copies")
    spread = keyed.join(busy, join_key, "left").withColumns(
        {j: F.when(F.col("_busy_first").isNull(), F.col(j)).otherwise(_no_key()) for j in join_key})
    marked = spread.join(others, join_key, "left").withColumn("_first", F.coalesce("_busy_first", "_first")).drop("_busy_first")
    later_copy = valid & F.coalesce(order != F.col("_first"), F.lit(False))
    reason = F.coalesce(F.col("_check"), F.when(later_copy, F.lit("duplicate_key")))
    return marked.withColumn("reject_reason", reason).drop("_first", *join_key)


def _no_key() -> Column:
    """Stands in for a missing key, below every 32-bit integer; valid lines always have their key."""
    return F.lit(-(2 ** 40)) - F.pmod(F.xxhash64("file_name", "line_no"), F.lit(2 ** 60))


def transaction_checks(txn_lines: DataFrame, headers: bool = False) -> DataFrame:
    """Every non-header transaction line with its typed columns and ``_check`` (first failure).

    With ``headers``, the first line of each file stays too, checked like any other.

    Each field is converted once; a failed conversion is null, and the checks
    read those nulls.  Duplicate keys are not yet considered here.
    """
    rows = transaction_fields(txn_lines, headers)
    f = {i: F.col(f"f{i}") for i in range(1, 9)}
    typed = rows.select(
        "file_name", "line_no", "line", "landed_at", "n_fields", "_fields",
        _too_long(F.col("line"), F.col("_fields")).alias("_too_long"),
        C.parse_int(f[1]).alias("_acct"),
        C.parse_txn_datetime(f[2]).alias("transaction_datetime"),
        C.parse_amount(f[3]).alias("transaction_amount"),
        C.transaction_type(f[3]).alias("transaction_type"),
        C.parse_post_date(f[4]).alias("post_date"),
        f[5].alias("merchant_number"),
        C.descriptor_ok(f[6]).alias("_descriptor_ok"),
        C.merchant_name(f[6]).alias("merchant_name"),
        C.merchant_state(f[6]).alias("merchant_state"),
        C.parse_int(f[7]).alias("merchant_category"),
        C.parse_int(f[8]).alias("tran_number"),
    )
    checks = [
        ("field_count", F.col("n_fields") != 8),
        ("too_long", F.col("_too_long")),
        ("bad_integer", F.col("_acct").isNull() | F.col("merchant_category").isNull()
         | F.col("tran_number").isNull()),
        ("bad_datetime", F.col("transaction_datetime").isNull()),
        ("bad_amount", F.col("transaction_amount").isNull()),
        ("bad_post_date", F.col("post_date").isNull()),
        ("bad_descriptor", ~F.col("_descriptor_ok")),
    ]
    return typed.select(
        "file_name", "line_no", "line", "landed_at",
        _first_reason(checks).alias("_check"),
        F.col("_acct").cast("long").alias("account_number"),
        "transaction_datetime", "transaction_amount", "transaction_type", "post_date",
        "merchant_number", "merchant_name", "merchant_state", "merchant_category", "tran_number",
        "_fields",
    )


def classify_transaction_lines(txn_lines: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """All non-header lines with typed columns and ``reject_reason`` (null = accepted)."""
    return mark_duplicates(transaction_checks(txn_lines), ["account_number", "tran_number"], target_rows)


def _valid_apart_from_repeats(classified: DataFrame) -> DataFrame:
    # Filtering the classified lines (after the join) rather than the raw
    # checks keeps the optimizer from pushing the check below the projection,
    # where every field reference would re-run the line split.
    reason = F.col("reject_reason")
    return classified.where(reason.isNull() | (reason == "duplicate_key")).drop("reject_reason", "_check")


def valid_transaction_lines(txn_lines: DataFrame) -> DataFrame:
    """Lines whose only possible fault is a repeated key (repeats kept)."""
    return _valid_apart_from_repeats(classify_transaction_lines(txn_lines))


def transaction_rejects(txn_lines: DataFrame) -> DataFrame:
    """Rejected transaction lines with the first reason that applies."""
    return (classify_transaction_lines(txn_lines)
            .where(F.col("reject_reason").isNotNull())
            .select("file_name", "line_no", "line", "reject_reason"))


def accepted_transactions(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return classified.where(F.col("reject_reason").isNull()) \
        .select(*TRANSACTION_COLUMNS, *(extra or []))


def load_transactions(txn_lines: DataFrame) -> DataFrame:
    """Typed transactions: first valid line per (account_number, tran_number)."""
    return accepted_transactions(classify_transaction_lines(txn_lines))


def account_checks(acct_lines: DataFrame) -> DataFrame:
    """Every non-header account line mapped to account columns, with ``_check``."""
    rows = account_fields(acct_lines)
    typed = rows.select(
        "file_name", "line_no", "line", "landed_at", "n_fields",
        _too_long(F.col("line"), F.col("_fields")).alias("_too_long"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
        "street_address", "unit", "city", "state", "zip", "dob", "ssn",
        "email_address", "mobile_number",
        C.parse_int(F.col("account_number")).cast("long").alias("account_number"),
    )
    checks = [
        ("field_count", F.col("n_fields") != 12),
        ("too_long", F.col("_too_long")),
        ("bad_integer", F.col("account_number").isNull()),
    ]
    return typed.select("file_name", "line_no", "line", "landed_at", _first_reason(checks).alias("_check"),
                        *[c for c in typed.columns if c not in
                          ("file_name", "line_no", "line", "landed_at", "n_fields", "_too_long")])


def classify_account_lines(acct_lines: DataFrame) -> DataFrame:
    return mark_duplicates(account_checks(acct_lines), ["account_number"])


def valid_account_lines(acct_lines: DataFrame) -> DataFrame:
    """Account lines valid apart from repeats, mapped to account columns."""
    return _valid_apart_from_repeats(classify_account_lines(acct_lines))


def account_rejects(acct_lines: DataFrame) -> DataFrame:
    return (classify_account_lines(acct_lines)
            .where(F.col("reject_reason").isNotNull())
            .select("file_name", "line_no", "line", "reject_reason"))


def load_accounts(acct_lines: DataFrame) -> DataFrame:
    """Typed accounts: first delivered valid line per account number."""
    return classify_account_lines(acct_lines).where(F.col("reject_reason").isNull()) \
        .select(*ACCOUNT_COLUMNS)


def reject_known_keys(classified: DataFrame, accepted_before: DataFrame, key: list[str]) -> DataFrame:
    """Mark lines whose key an earlier load already accepted as 'duplicate_key'.

    ``accepted_before`` (the growing history) is first reduced to the keys of
    this step with a semi-join, where this step's keys are the small side
    (broadcast when their measured size allows, and a runtime Bloom filter
    on the history scan); only those hits are joined back to the lines.
    """
    step_keys = classified.where(F.col("reject_reason").isNull()).select(*key)
    # Accepted keys are unique across earlier loads, so the hits are too.
    hits = accepted_before.select(*key).join(step_keys, key, "left_semi").withColumn("_known", F.lit(True))
    return classified.join(hits, key, "left").withColumn(
        "reject_reason",
        F.when(F.col("reject_reason").isNull() & F.col("_known").isNotNull(), F.lit("duplicate_key"))
        .otherwise(F.col("reject_reason"))).drop("_known")


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Number of rejected lines per reason."""
    return rejects.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("lines"))
