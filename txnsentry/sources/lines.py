"""Raw CSV feeds as line tables, and their positional text fields.

A line table has one row per delivered line: ``file_name``, ``line_no``
(1-based), ``line`` (text without its LF; a CRLF file keeps the CR) and
``landed_at``.  Line 1 of every file is a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnsentry.functions.csv import field, split_csv_line
from txnsentry.schemas import ACCT_FIELDS, TXN_FIELDS


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV files (a path or glob) into the line-table form.

    Lines are split on LF only, so a CRLF file keeps its CR as the tables do.
    Large files are read in parallel splits; line numbers stay exact because
    each split's lines are counted and offset by the lines of the earlier
    splits of the same file (one small aggregate over the splits).
    ``landed_at`` is the file's modification time.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
                   F.monotonically_increasing_id().alias("row_id")))
    splits = raw.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("split_lines"), F.min("row_id").alias("first_row_id"))
    per_file = Window.partitionBy("file_name").orderBy("block_start") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "block_start", "first_row_id",
        F.coalesce(F.sum("split_lines").over(per_file), F.lit(0)).alias("lines_before"))
    return (raw.join(offsets, ["file_name", "block_start"])
            .select("file_name",
                    (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1)
                    .cast("int").alias("line_no"),
                    "line", "landed_at"))


def _positional(lines: DataFrame, names: list[str], headers: bool = False) -> DataFrame:
    fields = split_csv_line(F.col("line"))
    parsed = (lines if headers else lines.where(F.col("line_no") != 1)).select(
        "file_name", "line_no", "line", "landed_at", fields.alias("_fields"))
    return parsed.select(
        "file_name", "line_no", "line", "landed_at",
        F.size("_fields").cast("int").alias("n_fields"),
        *[field(F.col("_fields"), i + 1).alias(name) for i, name in enumerate(names)],
        "_fields")


def transaction_fields(txn_lines: DataFrame, headers: bool = False) -> DataFrame:
    """Transaction lines, without ``headers`` unless asked for, with ``n_fields`` and fields ``f1``..``f8``.

    Keeps ``line``, ``landed_at`` and the full ``_fields`` array for validation.
    """
    return _positional(txn_lines, TXN_FIELDS, headers)


def account_fields(acct_lines: DataFrame) -> DataFrame:
    """Non-header account lines with ``n_fields`` and the twelve named fields."""
    return _positional(acct_lines, ACCT_FIELDS)


def parse_transaction_lines(txn_lines: DataFrame) -> DataFrame:
    """Positional text fields of every non-header transaction line."""
    return transaction_fields(txn_lines).select("file_name", "line_no", "n_fields", *TXN_FIELDS)


def parse_account_lines(acct_lines: DataFrame) -> DataFrame:
    """Positional text fields of every non-header account line."""
    return account_fields(acct_lines).select("file_name", "line_no", "n_fields", *ACCT_FIELDS)
