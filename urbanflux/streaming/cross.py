"""Keeping the cross-feed daily table current while bike and air files stream in.

Both ingestion streams run in one application. After a micro-batch is
merged into its cleaned table, every (city, date) it touched is recomputed
from all cleaned rows so far (late rows included) and the cross table's
partitions for those city-days are replaced. Each batch's merge and refresh
hold one lock, so the last refresh of a city-day always sees both feeds'
merged rows.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflux.operators import air as A
from urbanflux.operators import bikes as B
from urbanflux.operators import cross as X
from urbanflux.sinks.files import write_partitions
from urbanflux.streaming.ingest import (AIR_ORDER, AIR_STREAM_TABLE, BIKE_ORDER, BIKE_STREAM_TABLE,
                                        start_air_stream, start_bike_stream)
from urbanflux.streaming.merge import layer_exists, read_merged


def refresh_city_days(spark: SparkSession, touched: DataFrame, weather_daily: DataFrame,
                      bike_table: str, air_table: str, cross_table: str) -> None:
    """Recompute the cross rows of the ``touched`` (city, date) pairs and replace their partitions.

    A city-day that has lost its last air reading gets a row of nulls in place of its old one.
    """
    touched = touched.select("city", "date").distinct()
    if not layer_exists(spark, air_table):
        return
    air = read_merged(spark, air_table, AIR_STREAM_TABLE, AIR_ORDER).join(touched, ["date", "city"], "left_semi")
    wide = A.air_daily_wide(A.air_exceedance(A.air_daily_stats(air.select(*A.CLEAN_COLUMNS))))
    if layer_exists(spark, bike_table):
        days = touched.select(F.date_format("date", "yyyy-MM-dd").alias("date")).distinct()
        bikes = read_merged(spark, bike_table, BIKE_STREAM_TABLE, BIKE_ORDER).join(days, "date", "left_semi")
        bikes_daily = B.city_daily_bikes(B.with_fill(bikes.select("snapshot_id", "pos", *B.CLEAN_COLUMNS)))
    else:
        bikes_daily = spark.createDataFrame([], "city string, date date, avg_usage_pressure double, "
                                                "critical_stations_count bigint")
    merged = X.city_daily_defaults(X.city_daily_merge(wide, weather_daily, bikes_daily))
    write_partitions(touched.join(merged, ["city", "date"], "left"), cross_table, ["city", "date"])


def start_city_daily_refresh(spark: SparkSession, bike_landing: str, air_landing: str, weather_daily: DataFrame,
                             bike_table: str, air_table: str, cross_table: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start both ingestion streams with a refresh of the touched city-days after every batch.

    Returns the two streaming queries (bikes, air).
    """
    lock = threading.Lock()

    def after_bikes(dates: DataFrame, batch_id: int) -> None:
        if layer_exists(dates.sparkSession, air_table):
            days = dates.select(F.col("date").try_cast("date").alias("date"))
            touched = read_merged(dates.sparkSession, air_table, AIR_STREAM_TABLE, AIR_ORDER).join(days, "date", "left_semi")
            refresh_city_days(dates.sparkSession, touched, weather_daily, bike_table, air_table, cross_table)

    def after_air(city_days: DataFrame, batch_id: int) -> None:
        refresh_city_days(city_days.sparkSession, city_days, weather_daily, bike_table, air_table, cross_table)

    bikes = start_bike_stream(spark, bike_landing, bike_table, f"{checkpoint}/bikes", max_files_per_trigger,
                              available_now, on_batch=after_bikes, lock=lock)
    air = start_air_stream(spark, air_landing, air_table, f"{checkpoint}/air", max_files_per_trigger,
                           available_now, on_batch=after_air, lock=lock)
    return bikes, air


def read_cross_table(spark: SparkSession, cross_table: str) -> DataFrame:
    """The cross table as written by the refresh, in the cross-feed columns."""
    return spark.read.parquet(cross_table).where("pollution_episode_flag is not null").select(*X.CROSS_COLUMNS)
