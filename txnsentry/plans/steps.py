"""Working through delivered files in steps that survive a stop.

A step takes the next files in order of landing and writes its result to a folder of
its own.  A marker made after the last write finishes the step; a folder without one
is left from a stopped run and ignored.  No step reads the result of another, so a step
costs the same however long the history is.  One run at a time may use a base folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsentry.plans import storage

FILES_PER_STEP = 64


def finished_steps(spark: SparkSession, base: str) -> list[str]:
    """Folders of the finished steps under ``base``."""
    names = storage.list_names(spark, f"{base}/_progress")
    return [f"{base}/steps/{n.removesuffix('.done')}" for n in names if n.endswith(".done")]


def run_steps(lines: DataFrame, base: str, write: Callable[[DataFrame, str], None],
              files_per_step: int = FILES_PER_STEP, stop_after: int | None = None) -> list[str]:
    """Give the files that no finished step holds to ``write(lines, folder)``; return all finished folders.

    Files of earlier calls stay finished when they leave the feed.  ``stop_after`` ends
    the call after that many files.
    """
    spark = lines.sparkSession
    landed = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    if done := finished_steps(spark, base):
        held = spark.read.schema("file_name string").parquet(*[f"{folder}/files" for folder in done])
        landed = landed.join(held, "file_name", "left_anti")
    waiting = [r["file_name"] for r in landed.orderBy("landed_at", "file_name").collect()][:stop_after]
    for start in range(0, len(waiting), files_per_step):
        names = waiting[start:start + files_per_step]
        step = uuid.uuid4().hex
        write(lines.where(F.col("file_name").isin(names)), f"{base}/steps/{step}")
        spark.createDataFrame([(n,) for n in names], "file_name string").coalesce(1).write.parquet(f"{base}/steps/{step}/files")
        storage.touch(spark, f"{base}/_progress/{step}.done")
        done.append(f"{base}/steps/{step}")
    return done
