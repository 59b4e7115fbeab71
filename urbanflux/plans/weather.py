"""Weather queries over a folder of landed tables.

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame. Only the landed files are counted at once, to choose how lines meet
their file's header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflux.operators import weather as W
from urbanflux.session import apply_required_conf
from urbanflux.sources import weather as S
from urbanflux.sources.tables import load


def _scan(spark: SparkSession, base: str) -> DataFrame:
    apply_required_conf(spark)
    return S.weather_csv_scan(load(spark, base, "weather_lines"))


def clean_table(spark: SparkSession, base: str) -> DataFrame:
    return W.weather_clean(_scan(spark, base))


def station_cities_table(spark: SparkSession, base: str) -> DataFrame:
    apply_required_conf(spark)
    return W.weather_station_cities(load(spark, base, "station_catalog"))


def by_city_table(spark: SparkSession, base: str) -> DataFrame:
    return W.observations_by_city(clean_table(spark, base), station_cities_table(spark, base))


def weather_csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Raw weather records matched to columns by each file's header."""
    return _scan(spark, base)


def weather_decode(spark: SparkSession, base: str) -> DataFrame:
    """The six typed measures of every raw record."""
    return W.weather_decode(_scan(spark, base))


def weather_clean(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned, typed and per-file deduplicated observations."""
    return clean_table(spark, base)


def station_catalog_filter(spark: SparkSession, base: str) -> DataFrame:
    """Download keys of the French stations."""
    apply_required_conf(spark)
    return S.station_catalog_filter(load(spark, base, "station_catalog"))


def ingest_manifest(spark: SparkSession, base: str, current_year: int = 2026) -> DataFrame:
    """French station-year files still to download."""
    apply_required_conf(spark)
    return S.ingest_manifest(load(spark, base, "station_catalog"), load(spark, base, "weather_files"), current_year)


def weather_station_cities(spark: SparkSession, base: str) -> DataFrame:
    """Every catalogued station with its nearest city centre."""
    return station_cities_table(spark, base)


def temperature_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Temperature anomalies per year and month."""
    return W.temperature_anomalies(clean_table(spark, base))


def weather_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation matrix of four weather measures."""
    return W.weather_correlation(clean_table(spark, base))


def seasonal_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Temperature summary per year and season."""
    return W.seasonal_temperature(clean_table(spark, base))


def extreme_days(spark: SparkSession, base: str) -> DataFrame:
    """Extreme weather days over all stations."""
    return W.extreme_days(clean_table(spark, base))


def anomaly_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Year x month grid of anomaly counts."""
    return W.anomaly_calendar(temperature_anomalies(spark, base))


def anomalies_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly counts in calendar order."""
    return W.anomalies_by_month(temperature_anomalies(spark, base))


def seasonal_series(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal summary in display order."""
    return W.seasonal_series(seasonal_temperature(spark, base))


def extreme_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of extreme days per kind."""
    return W.extreme_type_counts(extreme_days(spark, base))


def extremes_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Number of extreme days per year and kind."""
    return W.extremes_by_year(extreme_days(spark, base))


def city_daily_weather(spark: SparkSession, base: str) -> DataFrame:
    """Daily weather per city."""
    return W.city_daily_weather(by_city_table(spark, base))


def city_extreme_days(spark: SparkSession, base: str) -> DataFrame:
    """Extreme weather days per city."""
    return W.city_extreme_days(by_city_table(spark, base))


def station_hour_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of each year's hours with an observation, per station."""
    return W.station_hour_coverage(clean_table(spark, base))


def city_weather_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Stations and readings behind each city's daily weather."""
    return W.city_weather_coverage(by_city_table(spark, base))
