"""Session settings and shared scratch folders.

All instants in the warehouse are UTC, so every job pins the session time zone
to UTC before it builds a plan.  Jobs that must materialise intermediate data
(checkpoints, round-trip writes, staged tables) write below the folder named
by ``spark.checkpoint.dir``; on a cluster this must be a shared file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def get_or_create_session(master: str | None = None, app_name: str = "sensor-warehouse",
                          shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, also for a session built elsewhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on a shared file "
            "system before running jobs that checkpoint or write intermediate tables")
    # Single-machine session without a setting: a private folder is shared by
    # construction, because driver and executors are one process.
    local = tempfile.mkdtemp(prefix="sensor-warehouse-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a fresh, unique folder URI under the session's checkpoint folder.

    The folder is not created here; writers create it.  Every call returns a
    new path, so reruns never see files of an earlier run.
    """
    root = _checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local URI."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri
