"""Spark session settings the jobs rely on, and where written tables go."""

from __future__ import annotations

import hashlib
import os
import tempfile
from functools import cache

from pyspark.sql import SparkSession

# Session settings every job assumes: UTC times, adaptive execution with
# partition coalescing and skew-join splitting, and the Parquet/Snappy defaults.
REQUIRED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    # A stream looks up each new file by its path, by default in a task of its own for up to 10,000
    # files, and every task reports to the driver.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}

LAKE_ROOT_CONF = "spark.urbanflux.lakeRoot"


def build_session(master: str | None = None, app_name: str = "urbanflux",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs.

    On a cluster the master and resources come from spark-submit; locally a
    master such as ``local[8]`` can be given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        **REQUIRED_CONF,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Stream merges checkpoint every batch; let Spark remove checkpoints nothing refers to.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    for key, value in {**defaults, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_required_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs assume on an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


@cache
def _local_root(application: str) -> str:
    """One temporary folder for each session on a single machine."""
    return tempfile.mkdtemp(prefix=f"urbanflux-{application}-")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for written tables and stream checkpoints.

    Taken from ``spark.urbanflux.lakeRoot`` when set, else from the session's
    checkpoint folder (``spark.checkpoint.dir``). A session on one machine may
    have neither and gets a temporary folder; on a cluster that is an error.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {LAKE_ROOT_CONF} or spark.checkpoint.dir to a folder that all executors share")
        root = _local_root(spark.sparkContext.applicationId)
    return root.rstrip("/")


def lake_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """Folder holding the layers one job writes for one input folder.

    Distinct input folders and distinct jobs never share output, so jobs can
    run side by side and a rerun replaces exactly its own tables.
    """
    src = source_dir.rstrip("/")
    tag = hashlib.sha1(src.encode("utf-8")).hexdigest()[:10]
    return f"{shared_dir(spark)}/urbanflux-lake/{os.path.basename(src)}-{tag}/{job}"
