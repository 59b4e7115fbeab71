"""Air-quality queries over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflux.operators import air as A
from urbanflux.session import apply_required_conf
from urbanflux.sources import air as S
from urbanflux.sources.tables import load


def documents(spark: SparkSession, base: str) -> DataFrame:
    apply_required_conf(spark)
    return load(spark, base, "air_snapshots")


def flat(spark: SparkSession, base: str) -> DataFrame:
    return S.air_flatten(documents(spark, base))


def clean_table(spark: SparkSession, base: str) -> DataFrame:
    return A.air_clean(documents(spark, base))


def exceedance_table(spark: SparkSession, base: str) -> DataFrame:
    return A.air_exceedance(A.air_daily_stats(clean_table(spark, base)))


def wide_table(spark: SparkSession, base: str) -> DataFrame:
    return A.air_daily_wide(exceedance_table(spark, base))


def index_table(spark: SparkSession, base: str) -> DataFrame:
    return A.air_quality_index(wide_table(spark, base))


def air_snapshot_scan(spark: SparkSession, base: str) -> DataFrame:
    """Landed documents with capture date, time and size."""
    apply_required_conf(spark)
    return S.air_snapshot_scan(load(spark, base, "air_snapshots"))


def air_flatten(spark: SparkSession, base: str) -> DataFrame:
    """One row per location and sensor reading."""
    return flat(spark, base)


def air_pollutant_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Readings mapped to tracked pollutants by substring."""
    return A.air_pollutant_normalize(flat(spark, base))


def air_pollutant_exact_match(spark: SparkSession, base: str) -> DataFrame:
    """Readings mapped to tracked pollutants by exact name."""
    return A.air_pollutant_exact_match(flat(spark, base))


def air_value_filter(spark: SparkSession, base: str) -> DataFrame:
    """Readings with plausible values."""
    return A.air_value_filter(flat(spark, base))


def air_time_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Readings with UTC timestamps."""
    return A.air_time_normalize(flat(spark, base))


def nearest_city(spark: SparkSession, base: str) -> DataFrame:
    """Air locations with their nearest city centre."""
    return A.nearest_city_of_locations(documents(spark, base))


def city_locality_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Air locations placed by distance or by locality name."""
    return A.city_locality_fallback(documents(spark, base))


def air_clean(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned air reading table."""
    return clean_table(spark, base)


def air_clean_per_document(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned readings deduplicated per document only."""
    return A.air_clean_per_document(documents(spark, base))


def air_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    """Daily mean, max and count per city and pollutant."""
    return A.air_daily_stats(clean_table(spark, base))


def air_exceedance(spark: SparkSession, base: str) -> DataFrame:
    """Daily means flagged above their limit."""
    return exceedance_table(spark, base)


def air_daily_wide(spark: SparkSession, base: str) -> DataFrame:
    """Daily air table per city."""
    return wide_table(spark, base)


def episode_days(spark: SparkSession, base: str) -> DataFrame:
    """City-days with a pollution episode."""
    return A.episode_days(exceedance_table(spark, base))


def air_quality_index(spark: SparkSession, base: str) -> DataFrame:
    """Air-quality index per city and day."""
    return index_table(spark, base)


def city_worst_day(spark: SparkSession, base: str) -> DataFrame:
    """Each city's worst air day."""
    return A.city_worst_day(index_table(spark, base))


def air_long_format(spark: SparkSession, base: str) -> DataFrame:
    """Long list of four pollutants' daily means."""
    return A.air_long_format(index_table(spark, base))


def air_limit_profile(spark: SparkSession, base: str) -> DataFrame:
    """Percent of limit per city-day and pollutant."""
    return A.air_limit_profile(index_table(spark, base))


def air_zscores(spark: SparkSession, base: str) -> DataFrame:
    """Standardised daily means."""
    return A.air_zscores(index_table(spark, base))


def aqi_ranking(spark: SparkSession, base: str, direction: str = "desc", n: int | None = None) -> DataFrame:
    """City-days ranked by air-quality index."""
    return A.aqi_ranking(index_table(spark, base), direction, n)


def air_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Size of the daily air table."""
    return A.air_coverage(wide_table(spark, base))


def air_map_points(spark: SparkSession, base: str) -> DataFrame:
    """Map markers per city-day and pollutant."""
    return A.air_map_points(index_table(spark, base))


def dominant_pollutant(spark: SparkSession, base: str) -> DataFrame:
    """Each city's dominant pollutant relative to its limit."""
    return A.dominant_pollutant(A.air_limit_profile(index_table(spark, base)))


def pollution_daily_change(spark: SparkSession, base: str) -> DataFrame:
    """Day-to-day change of daily means."""
    return A.pollution_daily_change(A.air_daily_stats(clean_table(spark, base)))
