"""Bike-share queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflux.operators import bikes as B
from urbanflux.session import apply_required_conf
from urbanflux.sources import bikes as S
from urbanflux.sources.tables import load


def records(spark: SparkSession, base: str) -> DataFrame:
    apply_required_conf(spark)
    return S.bike_snapshot_scan(load(spark, base, "bike_snapshots"))


def filled(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned rows (with snapshot id and position) and their exact fullness."""
    return B.with_fill(B.bike_clean_with_source(records(spark, base)))


def bike_network_filter(spark: SparkSession, base: str) -> DataFrame:
    """French bike-share networks."""
    apply_required_conf(spark)
    return S.bike_network_filter(load(spark, base, "bike_networks"))


def bike_snapshot_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Station records of the French networks' landed responses."""
    return S.bike_snapshot_flatten(load(spark, base, "bike_network_polls"), bike_network_filter(spark, base))


def bike_snapshot_scan(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot records with snapshot id and position."""
    return records(spark, base)


def bike_clean(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned bike station table."""
    return B.bike_clean(records(spark, base))


def bike_fill_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Fullness of each station at each snapshot."""
    return B.bike_fill_ratio(B.bike_clean(records(spark, base)))


def stations_near_empty(spark: SparkSession, base: str) -> DataFrame:
    """Stations seen nearly empty."""
    return B.stations_near_empty(filled(spark, base))


def stations_saturated(spark: SparkSession, base: str) -> DataFrame:
    """Stations seen nearly full."""
    return B.stations_saturated(filled(spark, base))


def station_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Stations ranked by mean fullness."""
    return B.station_ranking(filled(spark, base))


def bike_hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean bikes and fullness per hour of day."""
    return B.bike_hourly_profile(filled(spark, base))


def city_bike_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per network city balance of bikes and slots."""
    return B.city_bike_balance(filled(spark, base))


def city_bike_balance_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per network city estimated distinct stations."""
    return B.city_bike_balance_approx(filled(spark, base))


def bike_shortage_zones(spark: SparkSession, base: str) -> DataFrame:
    """Map cells by how often their stations were nearly empty."""
    return B.bike_shortage_zones(filled(spark, base))


def city_daily_bikes(spark: SparkSession, base: str) -> DataFrame:
    """Per city and day fullness and critical stations."""
    return B.city_daily_bikes(filled(spark, base))


def station_daily_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per station and day, snapshots nearly empty or nearly full."""
    return B.station_daily_balance(filled(spark, base))


def bike_station_activity(spark: SparkSession, base: str) -> DataFrame:
    """Bikes taken and returned per station and day, and its busiest hour."""
    return B.bike_station_activity(B.bike_clean_with_source(records(spark, base), ("bikes_known",)))
