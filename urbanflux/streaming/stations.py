"""Bike alerts and indicator tables kept current while snapshots stream in.

After each batch the days it touched are read from the cleaned table, and their stored results
replaced. The tables are then put together from the stored days, so older snapshots are not read
again. A batch that was interrupted is replayed and replaces the same days. Late and repeated
files correct what earlier batches stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflux.operators import bike_days as D
from urbanflux.operators import bikes as B
from urbanflux.sinks.files import overwrite_table, write_partitions
from urbanflux.streaming.ingest import BIKE_ORDER, BIKE_STREAM_TABLE, start_bike_stream
from urbanflux.streaming.merge import in_partitions, read_merged

INDICATORS = ("stations_near_empty", "stations_saturated", "station_ranking", "bike_hourly_profile", "city_bike_balance")


def _store_days(spark: SparkSession, dates: DataFrame, rows: DataFrame, path: str) -> DataFrame:
    """Replace the stored results of ``dates`` and return those of all days.

    Each date also gets a row of nulls, as one left without results would otherwise keep its old ones.
    """
    stored = dates.select("date", F.lit(True).alias("marker")).unionByName(rows, allowMissingColumns=True)
    write_partitions(stored, path, ["date"])
    return spark.read.schema(stored.schema).parquet(path).where("marker is null").drop("marker")


def _start(spark: SparkSession, landing: str, root: str, refresh: Callable[[DataFrame, DataFrame], None],
           max_files_per_trigger: int | None, available_now: bool):
    """Clean landed snapshots into ``root/cleaned``; after each batch ``refresh`` gets its dates and all their rows."""
    table = f"{root}/cleaned"

    def after(dates: DataFrame, batch_id: int) -> None:
        rows = read_merged(dates.sparkSession, table, BIKE_STREAM_TABLE, BIKE_ORDER).where(in_partitions(dates, "date"))
        refresh(dates, rows)

    return start_bike_stream(spark, landing, table, f"{root}/checkpoint", max_files_per_trigger, available_now, on_batch=after)


def start_station_alerts(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Keep ``root/alerts`` current: the stations that were or are empty for more than 30 minutes.

    An alert appears with the first batch that holds a reading, of any station, over 30 minutes later.
    """
    def refresh(dates: DataFrame, rows: DataFrame) -> None:
        changes = _store_days(dates.sparkSession, dates, D.emptiness_changes(rows), f"{root}/changes")
        overwrite_table(D.station_empty_alerts(changes), f"{root}/alerts")

    return _start(spark, landing, root, refresh, max_files_per_trigger, available_now)


def read_station_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as of the last batch."""
    return spark.read.schema("station_id string, empty_since timestamp, refilled_at timestamp, station_name string, "
                             "ville string").parquet(f"{root}/alerts")


def start_bike_indicators(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Keep the five bike indicator tables current, each in a folder of its name below ``root/indicators``."""
    def refresh(dates: DataFrame, rows: DataFrame) -> None:
        filled = B.with_fill(rows).persist()
        stations = _store_days(dates.sparkSession, dates, D.station_days(filled), f"{root}/station_days")
        hours = _store_days(dates.sparkSession, dates, D.hour_days(filled), f"{root}/hour_days")
        filled.unpersist()
        for name, indicator in D.indicator_tables(stations, hours).items():
            overwrite_table(indicator, f"{root}/indicators/{name}")

    return _start(spark, landing, root, refresh, max_files_per_trigger, available_now)


def read_bike_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The five indicator tables as one, with ``table_name``; columns that a table lacks are null."""
    columns = {"station_id": "string", "station_name": "string", "city": "string", "hour": "int", "n_alerts": "bigint",
               "n_snapshots": "bigint", "n_stations": "bigint", "total_bikes": "bigint", "total_slots": "bigint",
               "avg_fill": "double", "avg_bikes": "double", "avg_slots": "double"}
    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    tables = [spark.read.schema(schema).parquet(f"{root}/indicators/{name}").select(F.lit(name).alias("table_name"), *columns)
              for name in INDICATORS]
    union = tables[0]
    for table in tables[1:]:
        union = union.unionByName(table)
    return union
