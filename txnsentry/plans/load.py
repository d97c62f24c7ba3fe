"""Loading the raw feeds into typed tables.

A load classifies every non-header line once, then writes the accepted rows
to the typed table and the rejected lines (with their reason) to a quarantine
table.  The classified lines are persisted between the two writes so the feed
is parsed once; a lost block is recomputed from the source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators import validate as V
from txnsentry.plans import storage
from txnsentry.plans.steps import FILES_PER_STEP, finished_steps, run_steps
from txnsentry.schemas import (ACCOUNT_COLUMNS, ACCOUNT_KEY, CHECKED_SCHEMA, LINE_SCHEMA, REJECT_COLUMNS,
                               TRANSACTION_COLUMNS, TRANSACTION_KEY)
from txnsentry.session import new_work_dir


@dataclass
class LoadResult:
    table: str
    quarantine: str | None = None
    skipped: bool = False
    rows_added: int | None = None
    rejects_by_reason: dict[str, int] = field(default_factory=dict)


def _write_classified(classified: DataFrame, columns: list[str], table: str, quarantine: str) -> LoadResult:
    """Write both tables beside their places, then move them there, the typed table last.

    A table in its place is therefore complete, and so is its quarantine; a
    quarantine without a table is left from a stopped load and kept under another name.
    """
    spark = classified.sparkSession
    attempt = new_work_dir(spark, "load").rsplit("-", 1)[1]
    staged = {place: f"{place}.__staging-{attempt}" for place in (quarantine, table)}
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.where(F.col("reject_reason").isNull()).select(*columns) \
            .write.mode("errorifexists").parquet(staged[table])
        rejects = classified.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)
        rejects.write.mode("errorifexists").parquet(staged[quarantine])
    finally:
        classified.unpersist()
    if storage.exists(spark, quarantine):
        storage.rename(spark, quarantine, f"{quarantine}.__stopped-{attempt}")
    for place, written in staged.items():
        storage.rename(spark, written, place)
    counts = V.reject_counts(spark.read.parquet(quarantine)).collect()
    return LoadResult(table, quarantine, rejects_by_reason={r["reject_reason"]: r["lines"] for r in counts})


def load_transaction_table(txn_lines: DataFrame, table: str, quarantine: str) -> LoadResult:
    """Write the typed transactions table and its quarantine; skip when the table exists."""
    spark = txn_lines.sparkSession
    if storage.exists(spark, table):
        return LoadResult(table, skipped=True)
    return _write_classified(V.classify_transaction_lines(txn_lines), TRANSACTION_COLUMNS, table, quarantine)


def load_account_table(acct_lines: DataFrame, table: str, quarantine: str) -> LoadResult:
    """Write the typed account table and its quarantine; skip when the table exists."""
    spark = acct_lines.sparkSession
    if storage.exists(spark, table):
        return LoadResult(table, skipped=True)
    return _write_classified(V.classify_account_lines(acct_lines), ACCOUNT_COLUMNS, table, quarantine)


def new_rows(candidates: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Candidate rows whose key the stored table does not hold (column order kept)."""
    return candidates.join(stored.select(*key), key, "left_anti").select(*candidates.columns)


def append_rows(spark: SparkSession, rows: DataFrame, table: str) -> int:
    """Append ``rows`` to ``table`` and return how many were added (counted while writing)."""
    seen = Observation("appended")
    rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(table)
    return int(seen.get["rows"])


def _write_counts(spark: SparkSession, counts: dict[str, int], folder: str) -> None:
    """What became of a feed's lines, as a small table: ``outcome``, ``lines``."""
    spark.createDataFrame(sorted(counts.items()), "outcome string, lines long").coalesce(1).write.parquet(folder)


def add_rows_beside(classified: DataFrame, stored: DataFrame, key: list[str], extra: list[str],
                    added: str, quarantine: str, counts: str) -> LoadResult:
    """Write a delivery's new rows to a folder of their own, to be read together with the store.

    The store is neither copied nor touched: ``spark.read.parquet(store, added)`` is the
    table after the delivery.  Rejected lines go to ``quarantine``.  ``counts`` reports the
    rows added and the lines rejected for each reason.
    """
    spark = classified.sparkSession
    columns = [c for c in stored.columns if c in classified.columns]
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = classified.where(F.col("reject_reason").isNull()).select(*columns, *extra)
        seen = Observation("added")
        new_rows(accepted, stored, key).observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(added)
        classified.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS).write.parquet(quarantine)
    finally:
        classified.unpersist()
    rejects = {r["reject_reason"]: r["lines"] for r in V.reject_counts(spark.read.parquet(quarantine)).collect()}
    result = LoadResult(added, quarantine, rows_added=int(seen.get["rows"]), rejects_by_reason=rejects)
    _write_counts(spark, {"added": result.rows_added, **rejects}, counts)
    return result


def append_transactions(txn_lines: DataFrame, txn_store: DataFrame) -> DataFrame:
    """Delivered transactions whose key the store does not hold yet."""
    return new_rows(V.load_transactions(txn_lines), txn_store, TRANSACTION_KEY)


def append_accounts(acct_lines: DataFrame, acct_store: DataFrame) -> DataFrame:
    return new_rows(V.load_accounts(acct_lines), acct_store, ACCOUNT_KEY)


def upsert_accounts(acct_lines: DataFrame, acct_store: DataFrame) -> DataFrame:
    """The account table after merging deliveries: the latest valid line of an account wins.

    The latest line per account is one aggregate (``max_by`` on the delivery
    order, combined map-side), then a full outer join with the store.
    """
    valid = V.valid_account_lines(acct_lines)
    order = F.struct("landed_at", "file_name", "line_no")
    latest = valid.groupBy("account_number").agg(
        F.max_by(F.struct(*[c for c in ACCOUNT_COLUMNS if c != "account_number"]), order).alias("_new"))
    merged = acct_store.select(*ACCOUNT_COLUMNS).join(latest, "account_number", "full_outer")
    return merged.select(*[
        (F.col("account_number") if c == "account_number"
         else F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c))
        for c in ACCOUNT_COLUMNS])


def replace_table(spark: SparkSession, new_content: DataFrame, table: str) -> str:
    """Write ``new_content`` in place of ``table``; the old folder is kept beside it, renamed.

    The new table is written completely before the swap, so a failure leaves
    the old table in place.
    """
    staging = f"{table}.__staging-{new_work_dir(spark, 'swap').rsplit('-', 1)[1]}"
    new_content.write.mode("errorifexists").parquet(staging)
    replaced = None
    if storage.exists(spark, table):
        replaced = staging.replace("__staging-", "__replaced-")
        storage.rename(spark, table, replaced)
    storage.rename(spark, staging, table)
    return replaced or ""


def resume_transaction_load(txn_lines: DataFrame, base: str, files_per_step: int = FILES_PER_STEP,
                            stop_after: int | None = None) -> DataFrame:
    """Load transaction files in order of landing with durable progress; restartable.

    Each step parses and checks the next files, once, and keeps every line with its
    typed columns.  Which line of a key came first is settled over all finished files
    when the table is read, so no step looks at earlier ones, and the result does not
    depend on where runs stopped.  ``stop_after`` stops after that many files in this
    call (for restart drills).  Returns the typed table of the finished files.
    """
    run_steps(txn_lines, base, _write_checked, files_per_step, stop_after)
    return V.accepted_transactions(_resumed_lines(txn_lines.sparkSession, base))


def _write_checked(lines: DataFrame, folder: str) -> None:
    V.transaction_checks(lines).select(*CHECKED_SCHEMA.names).write.parquet(f"{folder}/lines")


def _resumed_lines(spark: SparkSession, base: str) -> DataFrame:
    folders = [f"{folder}/lines" for folder in finished_steps(spark, base)]
    checked = spark.read.schema(CHECKED_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], CHECKED_SCHEMA)
    return V.mark_duplicates(checked, TRANSACTION_KEY)


def resumed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejects of the finished files of a resumable load."""
    return _resumed_lines(spark, base).where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)


def load_transactions_from(spark: SparkSession, lines_path: str, table: str, quarantine: str) -> LoadResult:
    """Load a stored line table by path; fails before writing when the input is missing."""
    storage.require_inputs(spark, lines_path)
    return load_transaction_table(spark.read.schema(LINE_SCHEMA).parquet(lines_path), table, quarantine)


def load_accounts_from(spark: SparkSession, lines_path: str, table: str, quarantine: str) -> LoadResult:
    storage.require_inputs(spark, lines_path)
    return load_account_table(spark.read.schema(LINE_SCHEMA).parquet(lines_path), table, quarantine)


def quarantine_transaction_lines(txn_lines: DataFrame, quarantine: str) -> dict[str, int]:
    """Write the rejected lines with their reason, and beside them the count per reason; return these counts."""
    V.transaction_rejects(txn_lines).write.mode("errorifexists").parquet(quarantine)
    spark = txn_lines.sparkSession
    counts = {r["reject_reason"]: r["lines"] for r in V.reject_counts(spark.read.parquet(quarantine)).collect()}
    _write_counts(spark, counts, f"{quarantine}_counts")
    return counts


def append_delivery(spark: SparkSession, txn_lines: DataFrame, store_path: str, quarantine: str,
                    staging: str) -> LoadResult:
    """Append a delivery's new transactions to the stored table and quarantine its rejects.

    The new rows (keys the store does not hold) are staged first, so the store
    is never read while it is being appended to; the count of rows added is
    taken while appending.  ``add_rows_beside`` leaves the stored table as it is.
    """
    classified = V.classify_transaction_lines(txn_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new_rows(V.accepted_transactions(classified), spark.read.parquet(store_path), TRANSACTION_KEY) \
            .write.mode("errorifexists").parquet(staging)
        classified.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS) \
            .write.mode("errorifexists").parquet(quarantine)
    finally:
        classified.unpersist()
    added = append_rows(spark, spark.read.parquet(staging), store_path)
    counts = V.reject_counts(spark.read.parquet(quarantine)).collect()
    return LoadResult(store_path, quarantine, rows_added=added,
                      rejects_by_reason={r["reject_reason"]: r["lines"] for r in counts})
