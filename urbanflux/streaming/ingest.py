"""Structured Streaming ingestion of landed bike snapshots and air documents.

A landing folder receives either files of landed records (the layout of the
``bike_snapshots`` and ``air_snapshots`` tables) or the collectors' own JSON
documents. Each stream reads new files, cleans every micro-batch with the batch cleaners and
merges it into its cleaned table with :func:`merge_keep_first`. The stream's
checkpoint records which files were committed, so a stopped stream resumes
after the last committed batch; a batch interrupted before its commit is
replayed, and replays are harmless. Late files and day-old readings are
cleaned like any other: there is no watermark, nothing is dropped for lateness.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflux.functions.types import schema
from urbanflux.operators import air as A
from urbanflux.operators import bikes as B
from urbanflux.plans.layers import NULL_DATE_PARTITION
from urbanflux.sources import bikes as SB
from urbanflux.sources.files import (AIR_FOLDER, BIKE_FOLDER, air_documents, bike_records, is_air_document,
                                     is_bike_document, whole_files)
from urbanflux.streaming.merge import ensure_checkpoint_dir, merge_keep_first, read_merged

# Landed bike snapshot records, one row per element of a snapshot document.
BIKE_LANDED = schema(
    "snapshot_file string, landed_at timestamp, pos int, station_id string, station_name string, latitude double, "
    "longitude double, bikes_available int, free_slots int, reseau string, ville string, timestamp string")

# Landed air documents, one row per collector run.
AIR_LANDED = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("location", T.StructType([
            T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
            T.StructField("locality", T.StringType()),
            T.StructField("coordinates", T.StructType([
                T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]))])),
        T.StructField("sensors", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("parameter", T.StructType([
                T.StructField("name", T.StringType()), T.StructField("units", T.StringType())])),
            T.StructField("value", T.DoubleType()), T.StructField("datetime", T.StringType())])))]))),
])

# Cleaned tables written by the streams: keys first, then the partition columns.
BIKE_STREAM_TABLE = schema(
    "station_id string, timestamp timestamp, station_name string, latitude double, longitude double, "
    "bikes_available int, free_slots int, total_docks int, reseau string, ville string, snapshot_id string, "
    "pos int, bikes_known boolean, date string")
AIR_STREAM_TABLE = schema(
    "sensor_id string, pollutant string, timestamp timestamp, value double, unit string, latitude double, "
    "longitude double, file_path string, loc_pos int, sensor_pos int, date date, city string")

# Of rows with one key the first by these columns stays.
BIKE_ORDER = ("snapshot_id", "pos")
AIR_ORDER = ("file_path", "loc_pos", "sensor_pos")


def clean_bike_batch(landed: DataFrame) -> DataFrame:
    """Batch cleaner applied to one micro-batch of landed bike records."""
    clean = B.bike_clean_with_source(SB.bike_snapshot_scan(landed), ("bikes_known",))
    day = F.coalesce(F.date_format("timestamp", "yyyy-MM-dd"), F.lit(NULL_DATE_PARTITION))
    return clean.withColumn("date", day)


def clean_air_batch(landed: DataFrame) -> DataFrame:
    """Batch cleaner applied to one micro-batch of landed air documents (before deduplication)."""
    return A.clean_readings(landed)


def _start(source: DataFrame, handle, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    """A reader of landed files, however long before the latest one they were written."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader


def _merge(clean: DataFrame, *into) -> DataFrame:
    clean = clean.persist()
    replaced = merge_keep_first(clean.sparkSession, clean, *into)
    clean.unpersist()
    return replaced


def _merge_bikes(landed: DataFrame, table: str) -> DataFrame:
    return _merge(clean_bike_batch(landed), table, BIKE_STREAM_TABLE, ["station_id", "timestamp"], BIKE_ORDER, ["date"], ["date"])


def _merge_air(landed: DataFrame, table: str) -> DataFrame:
    return _merge(clean_air_batch(landed), table, AIR_STREAM_TABLE, ["sensor_id", "pollutant", "timestamp"], AIR_ORDER,
                  ["date", "city"], ["date"])


def _merging(merge, table: str, on_batch=None, lock=None):
    """A handler of micro-batches that cleans and merges each, then tells ``on_batch`` what was replaced."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        with lock or nullcontext():
            replaced = merge(batch, table)
            if on_batch is not None:
                on_batch(replaced, batch_id)
    return handle


def start_bike_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      processing_time: str | None = "60 seconds", on_batch=None, lock=None):
    """Start the bike ingestion stream from ``landing`` into the cleaned table at ``table``.

    One row per station and time is kept across all batches: the one with
    the smallest (snapshot_id, pos). The table is partitioned by the date of
    the time, which the key determines, so a later batch finds and replaces
    an earlier row of the same key within that date only. ``on_batch`` is
    called after each merge with the partitions it replaced; ``lock``, when given,
    is held around the merge and that call.
    """
    ensure_checkpoint_dir(spark, f"{checkpoint}/rdd")
    source = _reader(spark, max_files_per_trigger).schema(BIKE_LANDED).parquet(landing)
    return _start(source, _merging(_merge_bikes, table, on_batch, lock), checkpoint, available_now, processing_time)


def start_air_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     processing_time: str | None = "60 seconds", on_batch=None, lock=None):
    """Start the air ingestion stream from ``landing`` into the cleaned table at ``table``.

    Each (sensor, pollutant, time) is kept once across all batches: the row
    with the smallest (file_path, loc_pos, sensor_pos). The table is
    partitioned by date and city.
    """
    ensure_checkpoint_dir(spark, f"{checkpoint}/rdd")
    source = _reader(spark, max_files_per_trigger).schema(AIR_LANDED).parquet(landing)
    return _start(source, _merging(_merge_air, table, on_batch, lock), checkpoint, available_now, processing_time)


def _start_documents(spark: SparkSession, root: str, folder: str, is_document, records, merge, table: str, report: str,
                     checkpoint: str, max_files_per_trigger: int | None, available_now: bool,
                     processing_time: str | None):
    """Start a stream of whole JSON documents below ``root/folder``.

    Files that hold no such document are written to ``report``, each batch to a folder of its
    own that a replay replaces.
    """
    ensure_checkpoint_dir(spark, f"{checkpoint}/rdd")

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.persist()
        files.where(~is_document(F.col("value"))).select("file_path").write.mode("overwrite").parquet(f"{report}/batch={batch_id}")
        merge(records(files), table)
        files.unpersist()

    try:
        source = whole_files(_reader(spark, max_files_per_trigger), root, folder, ".json")
    except AnalysisException:  # nothing has landed yet; writing no rows makes the folder
        spark.createDataFrame([], "value string").write.mode("append").text(f"{root}/{folder}")
        source = whole_files(_reader(spark, max_files_per_trigger), root, folder, ".json")
    return _start(source, handle, checkpoint, available_now, processing_time)


def start_bike_document_stream(spark: SparkSession, root: str, table: str, report: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True,
                               processing_time: str | None = "60 seconds"):
    """Clean bike snapshots straight from the JSON arrays that land in ``velos`` below ``root``.

    Merges as :func:`start_bike_stream` does, records in the order of their array.
    """
    return _start_documents(spark, root, BIKE_FOLDER, is_bike_document, bike_records, _merge_bikes, table, report,
                            checkpoint, max_files_per_trigger, available_now, processing_time)


def start_air_document_stream(spark: SparkSession, root: str, table: str, report: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              processing_time: str | None = "60 seconds"):
    """Clean air readings straight from the JSON documents in the date folders of ``pollution`` below ``root``.

    Merges as :func:`start_air_stream` does. New date folders are picked up; a reading with an
    unusable field is dropped or completed by the cleaner alone, the rest of its document stays.
    """
    return _start_documents(spark, root, AIR_FOLDER, is_air_document, air_documents, _merge_air, table, report,
                            checkpoint, max_files_per_trigger, available_now, processing_time)


def read_document_report(spark: SparkSession, report: str) -> DataFrame:
    """``file_path`` of the landed files that a document stream could not read."""
    return spark.read.schema("file_path string, batch bigint").parquet(report).select("file_path").distinct()


def read_bike_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned bike table written by the stream, in the cleaned-table columns."""
    return read_merged(spark, table, BIKE_STREAM_TABLE, BIKE_ORDER).select(*B.CLEAN_COLUMNS)


def read_air_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned air table written by the stream, in the cleaned-table columns."""
    return read_merged(spark, table, AIR_STREAM_TABLE, AIR_ORDER).select(*A.CLEAN_COLUMNS)
