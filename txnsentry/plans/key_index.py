"""An index of all accepted transaction keys and the line that each came from.

Every delivery adds one row for each of its keys: the first valid line, the last
landing and the number of valid lines.  Such rows merge in any order, so the index is
the same however the deliveries are divided, and adding to it reads nothing of what it
holds.  Rows lie in folders by a hash of the key; a load looks its keys up in the
folders that can hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.operators import validate as V
from txnsentry.plans import storage
from txnsentry.plans.steps import FILES_PER_STEP, finished_steps, run_steps
from txnsentry.schemas import DELIVERY_ORDER, TRANSACTION_KEY

BUCKETS = 64
_ENTRY = ("account_number long, tran_number int, first struct<landed_at: timestamp_ntz, file_name: string, line_no: int>, "
          "last timestamp_ntz, lines long")


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*[F.col(k).cast("long") for k in TRANSACTION_KEY]), F.lit(BUCKETS)).cast("int")


def _write_entries(entries: DataFrame, folder: str) -> None:
    entries.withColumn("bucket", _bucket()).repartition("bucket").write.partitionBy("bucket").mode("overwrite").parquet(folder)


def _write_delivery(lines: DataFrame, folder: str) -> None:
    # Counting valid lines, instead of filtering them first, parses each line once.
    valid = F.col("_check").isNull()
    entries = V.transaction_checks(lines).groupBy(*TRANSACTION_KEY).agg(
        F.min(F.when(valid, F.struct(*DELIVERY_ORDER))).alias("first"), F.max(F.when(valid, F.col("landed_at"))).alias("last"),
        F.count_if(valid).alias("lines"))
    _write_entries(entries.where("lines > 0"), f"{folder}/keys")


def index_store(txn_store: DataFrame, base: str) -> None:
    """Enter the keys of the stored table, once; they came from no line."""
    spark = txn_store.sparkSession
    if storage.exists(spark, f"{base}/store.done"):
        return
    keys = txn_store.select(*TRANSACTION_KEY).distinct()
    _write_entries(keys.selectExpr("*", "cast(null as timestamp_ntz) as last", "0L as lines"), f"{base}/store")
    storage.touch(spark, f"{base}/store.done")


def index_deliveries(txn_lines: DataFrame, base: str, files_per_step: int = FILES_PER_STEP, stop_after: int | None = None) -> None:
    """Enter the files that the index does not know yet."""
    run_steps(txn_lines, base, _write_delivery, files_per_step, stop_after)


def _entries(spark: SparkSession, base: str, buckets: list[int] | None) -> DataFrame:
    every = spark.createDataFrame([], f"{_ENTRY}, stored boolean")
    store = [f"{base}/store"] if storage.exists(spark, f"{base}/store.done") else []
    for folders, stored in (([f"{folder}/keys" for folder in finished_steps(spark, base)], False), (store, True)):
        if buckets is not None:
            wanted = {f"bucket={b}" for b in buckets}
            folders = [f"{folder}/{name}" for folder in folders for name in storage.list_names(spark, folder) if name in wanted]
        if folders:
            # One scan of all folders: a scan for each would be listed and planned by itself, for every step ever made.
            found = spark.read.schema(_ENTRY).option("recursiveFileLookup", "true").parquet(*folders)
            every = every.unionByName(found.withColumn("stored", F.lit(stored)))
    return every.groupBy(*TRANSACTION_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("lines").alias("lines"), F.bool_or("stored").alias("stored"))


def accepted_keys(spark: SparkSession, base: str) -> DataFrame:
    """The index: each key's source, accepted line, and how many of its lines were refused, and when last.

    A stored key refuses all its lines; any other accepts its first valid line in order of landing.
    """
    accepted = lambda name: F.when(~F.col("stored"), F.col(f"first.{name}")).alias(name)
    refused = F.col("lines") - F.when(F.col("stored"), 0).otherwise(1)
    return _entries(spark, base, None).select(
        *TRANSACTION_KEY, F.when(F.col("stored"), "store").otherwise("file").alias("source"),
        accepted("file_name"), accepted("line_no"), accepted("landed_at"),
        refused.alias("refused"), F.when(refused > 0, F.col("last")).alias("last_refused"))


def refuse_indexed(classified: DataFrame, base: str) -> DataFrame:
    """A delivery's classified lines, with those refused whose key the index has from elsewhere.

    Lines that the index itself accepted stay accepted, so a load that stopped after its
    delivery was entered can be repeated.  Of the index, only the folders that can hold
    keys of the delivery are read.
    """
    own = classified.where(F.col("reject_reason").isNull()).select(*TRANSACTION_KEY, F.struct(*DELIVERY_ORDER).alias("own"))
    buckets = [r["bucket"] for r in own.select(_bucket().alias("bucket")).distinct().collect()]
    taken = _entries(classified.sparkSession, base, buckets).join(own, TRANSACTION_KEY).where(F.col("stored") | (F.col("first") < F.col("own")))
    return V.reject_known_keys(classified, taken, TRANSACTION_KEY)
