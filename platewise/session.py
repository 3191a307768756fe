"""Session and storage helpers.

Jobs that persist results (snapshots, quarantines, stream state) write under
one shared storage root.  On a cluster that root is the folder the cluster
names in ``spark.checkpoint.dir``; only a local session without that setting
gets a fresh private folder, so nothing machine-local is used on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "platewise") -> SparkSession:
    """A session with the settings the jobs are tuned for (tests and local runs)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:  # sparkContext is unavailable on Spark Connect
        value = None
    return value or None


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  A local session
    without it gets a private temporary folder (and sets it as the checkpoint
    dir); a non-local session without it is an error.
    """
    key = id(spark)
    if key in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[key]
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master if hasattr(spark, "sparkContext") else ""
    if not str(master).startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="platewise-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    _LOCAL_ROOTS[key] = root
    return root


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused location for one written snapshot of ``name``."""
    return f"{storage_root(spark)}/platewise/{name}/{uuid.uuid4().hex}"
