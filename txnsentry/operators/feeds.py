"""Reconciliation of the raw transaction feed: repeats, conflicts, lateness, re-sent files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.csv import strip_one_cr
from txnsentry.operators import validate as V
from txnsentry.schemas import TRANSACTION_COLUMNS, TRANSACTION_KEY


def duplicate_transaction_keys(txn_lines: DataFrame) -> DataFrame:
    """Keys held by two or more valid lines, with how many distinct contents they carry."""
    valid = V.valid_transaction_lines(txn_lines)
    order = F.struct("landed_at", "file_name", "line_no")
    return (valid.groupBy("account_number", "tran_number")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct(F.to_json("_fields")).alias("distinct_contents"),
                 F.min_by("file_name", order).alias("first_file"),
                 F.max_by("file_name", order).alias("last_file"))
            .where(F.col("lines") >= 2))


def conflicting_redeliveries(txn_lines: DataFrame, txn_store: DataFrame) -> DataFrame:
    """Loaded rows whose key is stored with other values (the append refuses them)."""
    loaded = V.load_transactions(txn_lines)
    others = [c for c in TRANSACTION_COLUMNS if c not in TRANSACTION_KEY]
    stored = txn_store.select(*TRANSACTION_KEY, *[F.col(c).alias(f"_s_{c}") for c in others])
    joined = loaded.join(stored, TRANSACTION_KEY, "inner")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in sorted(others)]))
    return (joined.select(*TRANSACTION_KEY,
                          F.col("_s_transaction_amount").alias("store_amount"),
                          F.col("transaction_amount").alias("line_amount"),
                          diffs.alias("differing_columns"))
            .where(F.size("differing_columns") > 0))


def load_quality_by_file(txn_lines: DataFrame) -> DataFrame:
    """Lines per file and outcome: 'header', 'accepted' or the reject reason."""
    classified = V.classify_transaction_lines(txn_lines) \
        .select("file_name", F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome"))
    headers = txn_lines.where(F.col("line_no") == 1).select("file_name", F.lit("header").alias("outcome"))
    return classified.unionByName(headers).groupBy("file_name", "outcome") \
        .agg(F.count(F.lit(1)).alias("lines"))


def late_arriving_transactions(txn_lines: DataFrame, max_hours: int = 72) -> DataFrame:
    """Loaded transactions that landed more than ``max_hours`` after they happened."""
    rows = V.accepted_transactions(V.classify_transaction_lines(txn_lines), ["landed_at"])
    seconds = F.timestamp_diff("SECOND", F.col("transaction_datetime"), F.col("landed_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("transaction_datetime"), F.col("landed_at"))
    return (rows.where(micros > max_hours * 3_600_000_000)
            .select("account_number", "tran_number", "transaction_datetime", "landed_at",
                    F.floor(seconds / 86400).cast("int").alias("lag_days")))


def resent_files(txn_lines: DataFrame) -> DataFrame:
    """Files whose content (lines after the header, CR dropped) equals an earlier file's.

    A file is never gathered in one place: its content is summarised by a
    128-bit, order-sensitive fingerprint (XOR of two 64-bit hashes of
    ``(line_no, line)``) plus its line count, aggregated map-side.  Each file
    is paired with the earliest file of equal fingerprint, and the pair is
    then confirmed line by line with a join on ``line_no``, so a fingerprint
    collision can never report a false copy.
    """
    body = txn_lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "landed_at", strip_one_cr(F.col("line")).alias("text"))
    prints = body.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "text")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), "text", "line_no")).alias("h2"))
    first = prints.groupBy("h1", "h2", "lines").agg(
        F.min(F.struct("landed_at", "file_name")).alias("_orig"))
    candidates = (prints.join(first, ["h1", "h2", "lines"])
                  .where(F.col("_orig.file_name") != F.col("file_name"))
                  .select("file_name", F.col("_orig.file_name").alias("original_file"), "lines"))
    copy = body.select("file_name", "line_no", "text")
    orig = body.select(F.col("file_name").alias("original_file"), "line_no", F.col("text").alias("o_text"))
    mismatched = (candidates.select("file_name", "original_file").join(copy, "file_name")
                  .join(orig, ["original_file", "line_no"], "left")
                  .where(~F.col("text").eqNullSafe(F.col("o_text")))
                  .select("file_name").distinct())
    return candidates.join(mismatched, "file_name", "left_anti")
