"""Bike results kept per UTC day, from which tables over the whole history are put together.

A day's sums and changes are computed from that day's rows alone, so new snapshots touch
only the days they belong to. All sums are exact integers: the combined tables equal those
computed from every row at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflux.functions.numeric import half_even_fraction, half_even_quotient
from urbanflux.operators.bikes import EMPTY_BELOW_MILLI, FULL_ABOVE_MILLI

# Stations empty for longer than this are reported.
EMPTY_MINUTES = 30


def station_days(filled: DataFrame) -> DataFrame:
    """Sums per date and station (as named then): all rows, nearly empty ones and nearly full ones.

    ``first_empty`` and ``first_full`` say where the first such row stands in time order.
    """
    place = F.struct(F.col("timestamp").isNull().alias("unread"), "timestamp", "snapshot_id", "pos")
    seen = {"empty": F.col("fill_milli") < EMPTY_BELOW_MILLI, "full": F.col("fill_milli") > FULL_ABOVE_MILLI}
    parts = [part for name, condition in seen.items() for part in (
        F.count_if(condition).alias(f"n_{name}"), F.sum(F.when(condition, F.col("fill_milli"))).alias(f"fill_{name}"),
        F.min(F.when(condition, place)).alias(f"first_{name}"))]
    return filled.groupBy("date", "station_id", "station_name", "ville").agg(
        F.count("*").alias("n"), F.sum("fill_milli").alias("fill"), F.sum("bikes_available").alias("bikes"),
        F.sum("free_slots").alias("slots"), *parts)


def hour_days(filled: DataFrame) -> DataFrame:
    """Sums per date and UTC hour, rows without a time left out."""
    return filled.where(F.col("timestamp").isNotNull()).groupBy("date", F.hour("timestamp").alias("hour")).agg(
        F.count("*").alias("n"), F.sum("fill_milli").alias("fill"), F.sum("bikes_available").alias("bikes"))


def _alerts(days: DataFrame, seen: str) -> DataFrame:
    def first(column: str):
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col(f"first_{seen}")))

    n = F.sum(f"n_{seen}")
    return days.where(F.col("station_id").isNotNull() & (F.col(f"n_{seen}") > 0)).groupBy("station_id").agg(
        first("station_name").alias("station_name"), first("ville").alias("city"), n.alias("n_alerts"),
        (F.sum(f"fill_{seen}") / n / 1000.0).alias("avg_fill"))


def indicator_tables(stations: DataFrame, hours: DataFrame) -> dict[str, DataFrame]:
    """The five bike indicator tables by name, from :func:`station_days` and :func:`hour_days`."""
    n, fill, bikes, slots = (F.sum(c) for c in ("n", "fill", "bikes", "slots"))
    avg_fill = (half_even_quotient(fill, n) / 1000.0).alias("avg_fill")
    avg_bikes = half_even_fraction(bikes, n, 3).alias("avg_bikes")
    return {
        "stations_near_empty": _alerts(stations, "empty"),
        "stations_saturated": _alerts(stations, "full"),
        "station_ranking": stations.dropna(subset=["station_id", "station_name", "ville"]).groupBy(
            "station_id", "station_name", F.col("ville").alias("city")).agg(
            avg_fill, avg_bikes, half_even_fraction(slots, n, 3).alias("avg_slots"), n.alias("n_snapshots")),
        "bike_hourly_profile": hours.groupBy("hour").agg(avg_bikes, avg_fill),
        "city_bike_balance": stations.where(F.col("ville").isNotNull()).groupBy(F.col("ville").alias("city")).agg(
            F.count_distinct("station_id").alias("n_stations"), bikes.alias("total_bikes"), slots.alias("total_slots"), avg_fill),
    }


def emptiness_changes(clean: DataFrame) -> DataFrame:
    """Per date and station its first row, and every row where it turns empty or stops being so.

    Rows without a station, a time or a counted number of bikes are left out. ``last_seen`` is
    the station's last row of the day.
    """
    day = Window.partitionBy("date", "station_id")
    known = clean.where(F.col("bikes_known") & F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
    rows = known.select("date", "station_id", "timestamp", "station_name", "ville", (F.col("bikes_available") == 0).alias("empty"))
    marked = rows.withColumn("before", F.lag("empty").over(day.orderBy("timestamp"))).withColumn(
        "last_seen", F.max("timestamp").over(day))
    return marked.where(~F.col("before").eqNullSafe(F.col("empty"))).drop("before")


def station_empty_alerts(changes: DataFrame) -> DataFrame:
    """Every stretch of more than 30 minutes in which a station had no bike.

    It ends with the station's next row that has bikes. A station that reports nothing more, or
    nothing but emptiness, counts as empty until the latest row of any station.
    """
    latest = F.lit(changes.agg(F.max("last_seen")).first()[0]).cast("timestamp")
    by_time = Window.partitionBy("station_id").orderBy("timestamp")
    turns = changes.withColumn("before", F.lag("empty").over(by_time)).where(~F.col("before").eqNullSafe(F.col("empty")))
    spells = turns.withColumn("refilled_at", F.lead("timestamp").over(by_time)).where("empty")
    long = F.coalesce("refilled_at", latest) > F.col("timestamp") + F.make_dt_interval(mins=F.lit(EMPTY_MINUTES))
    return spells.where(long).select("station_id", F.col("timestamp").alias("empty_since"), "refilled_at", "station_name", "ville")
