"""Records that cleaning drops, with the first reason that holds, to trace losses to their files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflux.functions.timeparse import parse_bike_time, parse_weather_time
from urbanflux.operators import air as A

COLUMNS = ("feed", "file_path", "record", "reason", "landed")


def _rejected(rows: DataFrame, feed: str, record: Column, reason: Column, keys: list[str], order: list[str]) -> DataFrame:
    """Rows with a reason, and those that repeat the key of a row kept before them.

    Rows that have a reason already are spread by their own place: many share a null key.
    """
    rows = rows.select("*", record.alias("record"), reason.alias("found"))
    alone = F.when(F.col("found").isNotNull(), F.xxhash64("file_path", "record"))
    rank = F.row_number().over(Window.partitionBy(*keys, alone).orderBy(*order))
    why = F.coalesce("found", F.when(F.col("rank") > 1, F.lit("repeat")))
    return (rows.withColumn("rank", rank).withColumn("reason", why).where(F.col("reason").isNotNull())
            .select(F.lit(feed).alias("feed"), "file_path", "record", "reason", "landed"))


def rejected_weather(scan: DataFrame) -> DataFrame:
    """Scanned weather records that the weather cleaner drops."""
    rows = scan.select("file_path", "line_no", "station", parse_weather_time(F.col("date")).alias("time"),
                       F.to_json(F.struct(*scan.columns)).alias("landed"))
    reason = F.when(F.coalesce("station", F.lit("")) == "", "no_station").when(F.col("time").isNull(), "bad_time")
    return _rejected(rows, "weather", F.col("line_no").cast("string"), reason, ["file_path", "station", "time"], ["line_no"])


def rejected_bikes(records: DataFrame) -> DataFrame:
    """Snapshot records that the bike cleaner drops."""
    rows = records.select(
        F.concat(F.lit("velos/"), F.col("snapshot_id"), F.lit(".json")).alias("file_path"), "snapshot_id", "pos", "station_id",
        parse_bike_time(F.col("timestamp")).alias("time"), "latitude", "longitude", "bikes_available", "free_slots",
        F.to_json(F.struct(*records.columns)).alias("landed"))
    docks = F.coalesce("bikes_available", F.lit(0)) + F.coalesce("free_slots", F.lit(0))
    reason = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), "no_position")
              .when(F.col("bikes_available").isNull() & F.col("free_slots").isNull(), "no_counts")
              .when(docks <= 0, "no_docks"))
    return _rejected(rows, "bikes", F.col("pos").cast("string"), reason, ["station_id", "time"], ["snapshot_id", "pos"])


def rejected_air(documents: DataFrame) -> DataFrame:
    """Flattened sensor readings that the air cleaner drops."""
    placed = A.flatten_with_city(documents, landed_location=True)
    landed = F.to_json(F.struct("location", "sensor_id", "parameter_name", "unit", "value", "datetime"))
    rows = placed.select(
        "file_path", "loc_pos", "sensor_pos", "city", "value", F.col("sensor_id").cast("string").alias("sensor_id"),
        A.pollutant_by_substring(F.col("parameter_name")).alias("pollutant"),
        A.reading_time(F.col("datetime"), F.col("file_path")).alias("time"),
        landed.alias("landed"))
    reason = (F.when(F.col("city").isNull(), "no_city").when(F.col("pollutant").isNull(), "other_pollutant")
              .when(~A.plausible_value(F.col("value")), "bad_value"))
    return _rejected(rows, "air", F.concat_ws("/", "loc_pos", "sensor_pos"), reason,
                     ["sensor_id", "pollutant", "time"], list(A.READING_KEY))
