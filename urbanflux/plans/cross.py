"""Cross-feed queries: the daily city table joining air, weather and bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflux.operators import cross as X
from urbanflux.plans import air as air_plans
from urbanflux.plans import bikes as bike_plans
from urbanflux.plans import weather as weather_plans


def merged_table(spark: SparkSession, base: str) -> DataFrame:
    return X.city_daily_merge(air_plans.wide_table(spark, base),
                              weather_plans.city_daily_weather(spark, base),
                              bike_plans.city_daily_bikes(spark, base))


def defaults_table(spark: SparkSession, base: str) -> DataFrame:
    return X.city_daily_defaults(merged_table(spark, base))


def city_daily_merge(spark: SparkSession, base: str) -> DataFrame:
    """Air city-days joined to weather and bikes, no defaults."""
    return merged_table(spark, base)


def city_daily_defaults(spark: SparkSession, base: str) -> DataFrame:
    """The cross-feed daily table with defaults."""
    return defaults_table(spark, base)


def cross_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise correlations among nine daily measures."""
    return X.cross_correlation(defaults_table(spark, base))


def usage_temperature_fit(spark: SparkSession, base: str) -> DataFrame:
    """Per city least-squares line of usage pressure on temperature."""
    return X.usage_temperature_fit(defaults_table(spark, base))


def wind_pm25_pairs(spark: SparkSession, base: str) -> DataFrame:
    """City-days with wind speed and PM2.5."""
    return X.wind_pm25_pairs(defaults_table(spark, base))


def calm_day_episode_share(spark: SparkSession, base: str) -> DataFrame:
    """Episode share on calm versus windy days."""
    return X.calm_day_episode_share(merged_table(spark, base))


def hot_day_ozone(spark: SparkSession, base: str) -> DataFrame:
    """Mean ozone on hot versus mild days."""
    return X.hot_day_ozone(merged_table(spark, base))


def bike_usage_by_weather(spark: SparkSession, base: str) -> DataFrame:
    """Bike usage in comfortable versus other weather."""
    return X.bike_usage_by_weather(merged_table(spark, base))


def bike_usage_during_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Bike usage on episode versus other days."""
    return X.bike_usage_during_episodes(merged_table(spark, base))


def bike_usage_in_rain(spark: SparkSession, base: str) -> DataFrame:
    """Bike usage on rainy versus dry days."""
    rain = X.city_rain_days(weather_plans.by_city_table(spark, base))
    return X.bike_usage_in_rain(bike_plans.city_daily_bikes(spark, base), rain)


def pollution_episode_periods(spark: SparkSession, base: str) -> DataFrame:
    """Pollution episodes as periods of days, with weather and bike use then and usually."""
    return X.pollution_episode_periods(merged_table(spark, base))
