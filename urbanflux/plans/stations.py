"""Queries on bike stations and sensors that combine feeds or look ahead, over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflux.operators import air_sensors, stations
from urbanflux.operators import bikes as B
from urbanflux.operators import cross as X
from urbanflux.operators import weather as W
from urbanflux.plans import air, bikes, cross, weather
from urbanflux.plans.layers import Lake
from urbanflux.session import lake_dir
from urbanflux.sinks.files import overwrite_table


def _stored(table: DataFrame, base: str, job: str, name: str) -> DataFrame:
    """A table written and read back: a forecast passes over its input several times, which is then cleaned once."""
    spark = table.sparkSession
    path = Lake(lake_dir(spark, base, job)).path("input", name)
    overwrite_table(table, path)
    return spark.read.schema(table.schema).parquet(path)


def bike_rebalancing_sources(spark: SparkSession, base: str) -> DataFrame:
    """For every nearly empty station at each snapshot, the closest nearly full one of its network."""
    clean = B.bike_clean_with_source(bikes.records(spark, base), ("counts_known",))
    return stations.bike_rebalancing_sources(B.with_fill(clean))


def bike_weather_asof(spark: SparkSession, base: str) -> DataFrame:
    """Every station reading with the latest weather observed in its city up to that moment."""
    return stations.bike_weather_asof(bikes.filled(spark, base), weather.by_city_table(spark, base))


def bike_fill_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The fullness of each station over the last week as predicted from the weeks before."""
    filled = bikes.filled(spark, base).select("station_id", "timestamp", "fill_ratio", "latitude", "longitude")
    return stations.bike_fill_forecast(_stored(filled, base, "bike_fill_forecast", "bikes"),
                                       _stored(weather.city_daily_weather(spark, base), base, "bike_fill_forecast", "weather"))


def air_sensor_drift(spark: SparkSession, base: str) -> DataFrame:
    """Air sensors whose level shifted against the others of their city."""
    return air_sensors.air_sensor_drift(air.air_clean(spark, base))


def temperature_normals(spark: SparkSession, base: str) -> DataFrame:
    """Usual temperature range of each weather station for every day of the year."""
    return W.temperature_normals(weather.clean_table(spark, base))


def interaction_periods(spark: SparkSession, base: str) -> DataFrame:
    """How bike use, pollution and weather moved together per city over each stretch of 30 days."""
    return X.interaction_periods(cross.city_daily_merge(spark, base))


def pollution_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Daily means of each air sensor over the last week as predicted from earlier days and the weather."""
    clean = air.air_clean(spark, base).select("sensor_id", "pollutant", "date", "value", "city")
    return air_sensors.pollution_forecast(_stored(clean, base, "pollution_forecast", "air"),
                                          _stored(weather.city_daily_weather(spark, base), base, "pollution_forecast", "weather"))


def cyclist_exposure(spark: SparkSession, base: str) -> DataFrame:
    """How many bikes are taken per station and day, and the fine particles at the closest air sensor."""
    clean = B.bike_clean_with_source(bikes.records(spark, base), ("bikes_known",))
    return stations.cyclist_exposure(B.bike_station_activity(clean), clean, air.air_clean(spark, base))
