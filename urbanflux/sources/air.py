"""Landed air-quality documents: capture metadata and flattened sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FOLDER_DATE = r"date=(\d{4}-\d{2}-\d{2})"
_SNAPSHOT_NAME = r"([^/]+)\.json$"
_RUN_TIME = r"snapshots_(\d{2})(\d{2})(\d{2})"


def folder_date(path) -> F.Column:
    """The capture date written after ``date=`` in a document path."""
    return F.try_to_date(F.regexp_extract(path, _FOLDER_DATE, 1), "yyyy-MM-dd")


def air_snapshot_scan(documents: DataFrame) -> DataFrame:
    """One row per landed document with its folder date, snapshot id, capture time and size."""
    day = folder_date(F.col("file_path"))
    name = F.regexp_extract("file_path", _SNAPSHOT_NAME, 1)
    capture = F.try_to_timestamp(
        F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
                 F.regexp_extract(name, _RUN_TIME, 1), F.lit(":"),
                 F.regexp_extract(name, _RUN_TIME, 2), F.lit(":"),
                 F.regexp_extract(name, _RUN_TIME, 3)),
        F.lit("yyyy-MM-dd HH:mm:ss"))
    return documents.select(
        "file_path",
        day.alias("folder_date"),
        name.alias("snapshot_id"),
        capture.alias("capture_time"),
        F.when(F.col("results").isNull(), F.lit(0)).otherwise(F.size("results")).cast("int").alias("n_locations"),
    )


def air_flatten(documents: DataFrame) -> DataFrame:
    """One row per location and sensor reading of every document, nothing filtered.

    ``loc_pos`` and ``sensor_pos`` are the 0-based positions in ``results`` and
    ``sensors``; locations with no sensors give no rows. Exploding is a
    per-document (narrow) step with no shuffle.
    """
    locs = documents.select("file_path", F.posexplode("results").alias("loc_pos", "loc"))
    return flatten_locations(locs.select("file_path", F.col("loc_pos").cast("int"), "loc"))


def flatten_locations(locs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Explode per-location rows (``file_path``, ``loc_pos``, ``loc`` struct and
    the ``extra`` columns) into one row per sensor reading."""
    readings = locs.select("file_path", "loc_pos", "loc", *extra, F.posexplode("loc.sensors").alias("sensor_pos", "s"))
    return readings.select(
        "file_path",
        "loc_pos",
        F.col("sensor_pos").cast("int"),
        F.col("loc.location.id").alias("location_id"),
        F.col("loc.location.locality").alias("locality"),
        F.col("loc.location.coordinates.latitude").alias("latitude"),
        F.col("loc.location.coordinates.longitude").alias("longitude"),
        F.col("s.id").alias("sensor_id"),
        F.col("s.parameter.name").alias("parameter_name"),
        F.col("s.parameter.units").alias("unit"),
        F.col("s.value").alias("value"),
        F.col("s.datetime").alias("datetime"),
        *extra,
    )
