"""Bike station cleaning and indicators.

Fullness is ``bikes_available / total_docks`` rounded half to even to three
decimals. It is carried as an exact integer number of thousandths
(``fill_milli``) so every mean and rounding below is exact and independent
of how Spark splits and combines partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflux import config as C
from urbanflux.functions.dedup import keep_first
from urbanflux.functions.geo import UNKNOWN_CITY, with_nearest_city
from urbanflux.functions.numeric import half_even_fraction, half_even_quotient
from urbanflux.functions.timeparse import parse_bike_time

CLEAN_COLUMNS = ("station_id", "timestamp", "station_name", "latitude", "longitude",
                 "bikes_available", "free_slots", "total_docks", "reseau", "ville")

EMPTY_BELOW_MILLI = round(C.BIKE_EMPTY_BELOW * 1000)
FULL_ABOVE_MILLI = round(C.BIKE_FULL_ABOVE * 1000)


def bike_clean_with_source(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned station rows that still carry ``snapshot_id`` and ``pos``.

    ``extra`` may ask for ``bikes_known`` and ``counts_known``: whether the landed record had a
    bike count, and whether it had both counts.

    In order: rows missing a coordinate are dropped (0 is a coordinate);
    rows missing both counts are dropped; a missing count becomes 0;
    ``total_docks`` is their sum and must be positive. The time is parsed
    (null when unreadable, row kept). One row per station and time (null
    equals null): the one with the smallest (snapshot_id, pos).
    """
    kept = (records
            .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .filter(F.col("bikes_available").isNotNull() | F.col("free_slots").isNotNull())
            .select(
                "snapshot_id", "pos", "station_id",
                parse_bike_time(F.col("timestamp")).alias("timestamp"),
                "station_name", "latitude", "longitude",
                F.col("bikes_available").isNotNull().alias("bikes_known"),
                (F.col("bikes_available").isNotNull() & F.col("free_slots").isNotNull()).alias("counts_known"),
                F.coalesce("bikes_available", F.lit(0)).alias("bikes_available"),
                F.coalesce("free_slots", F.lit(0)).alias("free_slots"),
                "reseau", "ville")
            .withColumn("total_docks", F.col("bikes_available") + F.col("free_slots"))
            .filter(F.col("total_docks") > 0))
    first = keep_first(kept, ["station_id", "timestamp"], ["snapshot_id", "pos"])
    return first.select("snapshot_id", "pos", *CLEAN_COLUMNS, *extra)


def bike_clean(records: DataFrame) -> DataFrame:
    """The cleaned bike station table."""
    return bike_clean_with_source(records).select(*CLEAN_COLUMNS)


def with_fill(clean: DataFrame) -> DataFrame:
    """Add ``fill_milli`` (exact thousandths) and ``fill_ratio`` (its double value)."""
    milli = half_even_quotient(F.col("bikes_available").cast("long") * 1000, F.col("total_docks"))
    return clean.withColumn("fill_milli", milli).withColumn("fill_ratio", F.col("fill_milli") / 1000.0)


def bike_fill_ratio(clean: DataFrame) -> DataFrame:
    """Fullness of each station at each snapshot."""
    return with_fill(clean).select("station_id", "timestamp", "fill_ratio")


def _alerts(filled: DataFrame, condition) -> DataFrame:
    rows = filled.filter(condition & F.col("station_id").isNotNull())
    order = F.struct(F.col("timestamp").isNull(), F.col("timestamp"), F.col("snapshot_id"), F.col("pos"))
    return rows.groupBy("station_id").agg(
        F.min_by("station_name", F.when(F.col("station_name").isNotNull(), order)).alias("station_name"),
        F.min_by("ville", F.when(F.col("ville").isNotNull(), order)).alias("city"),
        F.count("*").alias("n_alerts"),
        (F.sum("fill_milli") / F.count("*") / 1000.0).alias("avg_fill"),
    ).orderBy(F.col("n_alerts").desc())


def stations_near_empty(filled: DataFrame) -> DataFrame:
    """Stations seen nearly empty (fullness below 0.10), most alerts first.

    ``filled`` is :func:`with_fill` over :func:`bike_clean_with_source`. Name
    and city are the first non-null ones in time order.
    """
    return _alerts(filled, F.col("fill_milli") < EMPTY_BELOW_MILLI)


def stations_saturated(filled: DataFrame) -> DataFrame:
    """Stations seen nearly full (fullness above 0.90), most alerts first."""
    return _alerts(filled, F.col("fill_milli") > FULL_ABOVE_MILLI)


def station_ranking(filled: DataFrame) -> DataFrame:
    """Stations ranked by mean fullness, with mean bikes and free slots.

    Rows missing the station id, name or city are left out. Sorting uses the
    exact mean; the three means are then rounded to 3 decimals.
    """
    keys = ["station_id", "station_name", "ville"]
    rows = filled.dropna(subset=keys)
    agg = rows.groupBy(*keys).agg(
        F.sum("fill_milli").alias("s_fill"), F.sum("bikes_available").alias("s_bikes"),
        F.sum("free_slots").alias("s_slots"), F.count("*").alias("n_snapshots"))
    return agg.orderBy((F.col("s_fill") / F.col("n_snapshots")).desc()).select(
        "station_id", "station_name", F.col("ville").alias("city"),
        (half_even_quotient(F.col("s_fill"), F.col("n_snapshots")) / 1000.0).alias("avg_fill"),
        half_even_fraction(F.col("s_bikes"), F.col("n_snapshots"), 3).alias("avg_bikes"),
        half_even_fraction(F.col("s_slots"), F.col("n_snapshots"), 3).alias("avg_slots"),
        "n_snapshots")


def bike_hourly_profile(filled: DataFrame) -> DataFrame:
    """Mean bikes and fullness per UTC hour of day (rows without a time left out)."""
    rows = filled.filter(F.col("timestamp").isNotNull())
    agg = rows.groupBy(F.hour("timestamp").cast("int").alias("hour")).agg(
        F.sum("bikes_available").alias("s_bikes"), F.sum("fill_milli").alias("s_fill"), F.count("*").alias("n"))
    return agg.select(
        "hour",
        half_even_fraction(F.col("s_bikes"), F.col("n"), 3).alias("avg_bikes"),
        (half_even_quotient(F.col("s_fill"), F.col("n")) / 1000.0).alias("avg_fill"))


def city_bike_balance(filled: DataFrame) -> DataFrame:
    """Per network city (as written): distinct stations, bike and slot totals, mean fullness."""
    rows = filled.filter(F.col("ville").isNotNull())
    agg = rows.groupBy(F.col("ville").alias("city")).agg(
        F.count_distinct("station_id").alias("n_stations"),
        F.sum("bikes_available").cast("long").alias("total_bikes"),
        F.sum("free_slots").cast("long").alias("total_slots"),
        F.sum("fill_milli").alias("s_fill"), F.count("*").alias("n"))
    return agg.select("city", "n_stations", "total_bikes", "total_slots",
                      (half_even_quotient(F.col("s_fill"), F.col("n")) / 1000.0).alias("avg_fill"))


def city_bike_balance_approx(filled: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per network city: HyperLogLog++ estimate of distinct stations, and exact bike totals.

    With ``rsd=0.01`` the estimate is within 5% of the exact count with
    overwhelming probability, in constant memory per city.
    """
    rows = filled.filter(F.col("ville").isNotNull())
    return rows.groupBy(F.col("ville").alias("city")).agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("n_stations_est"),
        F.sum("bikes_available").cast("long").alias("total_bikes"))


def bike_shortage_zones(filled: DataFrame, cell_scale: float = 100.0) -> DataFrame:
    """Map cells (about 1 km at scale 100) with how often their stations were nearly empty."""
    cells = filled.select(
        F.floor(F.col("latitude") * cell_scale).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") * cell_scale).cast("int").alias("cell_lon"),
        "station_id", "fill_milli")
    agg = cells.groupBy("cell_lat", "cell_lon").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("fill_milli") < EMPTY_BELOW_MILLI).alias("n_empty"),
        F.count_distinct("station_id").alias("n_stations"))
    return agg.withColumn("empty_share", F.col("n_empty") / F.col("n_rows"))


def city_daily_bikes(filled: DataFrame) -> DataFrame:
    """Per city (nearest centre of the station) and UTC date: mean fullness and critical stations.

    Critical stations were nearly empty or nearly full at least once that day.
    Rows are first reduced per (station, position, day) with exact integer
    sums, so the city is placed once per station-day rather than once per
    snapshot; the city-day totals and distinct counts are then exact sums
    over those groups.
    """
    critical = (F.col("fill_milli") < EMPTY_BELOW_MILLI) | (F.col("fill_milli") > FULL_ABOVE_MILLI)
    per_station = (filled.filter(F.col("timestamp").isNotNull())
                   .groupBy("station_id", "latitude", "longitude", F.to_date("timestamp").alias("date"))
                   .agg(F.sum("fill_milli").alias("s_fill"), F.count(F.lit(1)).alias("n"),
                        F.bool_or(critical).alias("critical")))
    placed = with_nearest_city(per_station, "latitude", "longitude").filter(F.col("city") != UNKNOWN_CITY)
    agg = placed.groupBy("city", "date").agg(
        F.sum("s_fill").alias("s_fill"), F.sum("n").alias("n"),
        F.count_distinct(F.when(F.col("critical"), F.col("station_id"))).alias("critical_stations_count"))
    return agg.select(
        "city", "date",
        (half_even_quotient(F.col("s_fill"), F.col("n") * 10) / 100.0).alias("avg_usage_pressure"),
        "critical_stations_count")


def station_daily_balance(filled: DataFrame) -> DataFrame:
    """Per station and UTC date: snapshots seen, and how many were nearly empty or nearly full.

    The station-level view behind the city-level critical-station count;
    rows without a time are left out.
    """
    rows = filled.filter(F.col("timestamp").isNotNull() & F.col("station_id").isNotNull())
    return rows.groupBy("station_id", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_if(F.col("fill_milli") < EMPTY_BELOW_MILLI).alias("n_empty"),
        F.count_if(F.col("fill_milli") > FULL_ABOVE_MILLI).alias("n_saturated"),
        (F.sum("fill_milli") / F.count(F.lit(1)) / 1000.0).alias("avg_fill"))


def bike_station_activity(clean: DataFrame) -> DataFrame:
    """Bikes taken from and returned to each station per UTC day, and its busiest hour.

    A change is the difference to the station's previous known count, however long ago, and
    belongs to the hour of the later one. Takes cleaned rows with ``bikes_known``; a missing
    count is no count of 0. The busiest hour is the earliest with the most bikes moved, null
    when none moved.
    """
    before = F.lag("bikes_available").over(Window.partitionBy("station_id").orderBy("timestamp"))
    changes = (clean.where(F.col("bikes_known") & F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
               .select("station_id", "timestamp", (F.col("bikes_available") - before).cast("long").alias("change"))
               .where(F.col("change").isNotNull()))
    hours = changes.groupBy("station_id", F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour")).agg(
        F.count("*").alias("n"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("taken"),
        F.sum(F.greatest("change", F.lit(0))).alias("returned"))
    moved = F.col("taken") + F.col("returned")
    return hours.groupBy("station_id", "date").agg(
        F.sum("n").alias("n_changes"), F.sum("taken").alias("n_taken"), F.sum("returned").alias("n_returned"),
        F.max(F.when(moved > 0, F.struct(moved.alias("moved"), (-F.col("hour")).alias("h")))).alias("top"),
    ).select("station_id", "date", "n_changes", "n_taken", "n_returned", (-F.col("top.h")).alias("busiest_hour"))
