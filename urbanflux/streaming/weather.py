"""Incremental weather cleaning: only files landed since the last committed batch.

Landed files are taken in ``landed_at`` order, a batch of files at a time.
A batch's lines are cleaned and merged into the Silver weather layer, then
the batch's files are appended to a progress table; that append is the
commit. A run stopped anywhere resumes after the last committed file, and a
batch stopped before its commit is simply redone (the merge is idempotent).
A file landed again (same path, later ``landed_at``) replaces its earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflux.operators import weather as W
from urbanflux.plans.layers import SILVER_WEATHER, Lake
from urbanflux.sinks.files import read_layer, write_partitions
from urbanflux.sources import weather as SW
from urbanflux.streaming.merge import ensure_checkpoint_dir, layer_exists

PROGRESS_COLUMNS = ("file_path", "landed_at")


def progress_path(lake: Lake) -> str:
    return lake.path("progress", "weather_files")


def pending_files(spark: SparkSession, files: DataFrame, lake: Lake, batch_files: int) -> DataFrame:
    """The next ``batch_files`` landed files not yet committed, oldest first."""
    landed = files.select(*PROGRESS_COLUMNS)
    if layer_exists(spark, progress_path(lake)):
        done = spark.read.parquet(progress_path(lake)).select(*PROGRESS_COLUMNS)
        landed = landed.join(done, list(PROGRESS_COLUMNS), "left_anti")
    return landed.orderBy("landed_at", "file_path").limit(batch_files)


def ingest_batch(spark: SparkSession, batch_files: DataFrame, lines: DataFrame, lake: Lake) -> None:
    """Clean one batch of files and merge it into Silver weather, then commit the batch.

    Every (year, station) partition the batch writes to, or where the batch's
    files had rows before, is rebuilt from its rows of other files plus the
    batch's freshly cleaned rows (checkpointed before the partitions are
    replaced).
    """
    ensure_checkpoint_dir(spark, lake.path("checkpoints", "rdd"))
    paths = batch_files.select("file_path")
    # The range lets Parquet skip row groups without any of the batch's files.
    first, last = batch_files.agg(F.min("file_path"), F.max("file_path")).first()
    batch_lines = lines.where(F.col("file_path").between(first, last)).join(paths, "file_path", "left_semi")
    fresh = W.weather_clean_with_source(SW.weather_csv_scan(batch_lines)).select(*SILVER_WEATHER.fieldNames())
    if layer_exists(spark, lake.silver_weather):
        table = read_layer(spark, lake.silver_weather, SILVER_WEATHER)
        previous = table.join(paths, "file_path", "left_semi").select("year", "station_id")
        affected = fresh.select("year", "station_id").unionByName(previous).distinct()
        kept = table.join(affected, ["year", "station_id"], "left_semi").join(paths, "file_path", "left_anti")
        rows = kept.unionByName(fresh)
    else:
        rows = fresh
    write_partitions(rows.checkpoint(eager=True), lake.silver_weather, ["year", "station_id"], ["timestamp"])
    batch_files.select(*PROGRESS_COLUMNS).write.mode("append").parquet(progress_path(lake))


def ingest_pending(spark: SparkSession, files: DataFrame, lines: DataFrame, lake: Lake,
                   batch_files: int = 500, max_batches: int | None = None) -> int:
    """Process pending files batch after batch; returns the number of batches committed.

    ``max_batches`` stops early (as a scheduler's time budget would); the
    next call continues where this one stopped.
    """
    done = 0
    while max_batches is None or done < max_batches:
        batch = pending_files(spark, files, lake, batch_files).checkpoint(eager=True)
        if batch.isEmpty():
            break
        ingest_batch(spark, batch, lines, lake)
        done += 1
    return done


def silver_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per written (year, station) partition: rows, contributing files, first and last time."""
    silver = read_layer(spark, lake.silver_weather, SILVER_WEATHER)
    return silver.groupBy("year", "station_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_path").alias("n_files"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"))
