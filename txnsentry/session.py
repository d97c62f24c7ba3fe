"""Session construction and the shared work folder.

Jobs that write intermediate or output tables place them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage (HDFS, S3, ...), so a lost executor never loses a written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from measured shuffle sizes (broadcast
# only when the measured side is small) and splits skewed join partitions:
# one busy account may hold a large share of all transactions.  Splitting is
# forced even where it costs an extra shuffle, because the rules chain joins
# on the account key and would otherwise keep the hot partition whole.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
}

# Settings for sessions built by this library.
DEFAULT_CONF = {
    **RUNTIME_CONF,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the adaptive-execution settings to an existing session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "txnsentry",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the screening defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: jobs never fall back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the SparkContext use the configured folder for ``checkpoint()``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
