"""Bike stations beside their surroundings: where to fetch bikes, the weather at that moment, fullness ahead."""

from __future__ import annotations

import datetime
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflux.config import CITY_RADIUS_KM, EPISODE_LIMITS
from urbanflux.functions.geo import UNKNOWN_CITY, haversine_km, nearby_cubes, sphere_cube, valid_point, with_nearest_city
from urbanflux.operators.bikes import EMPTY_BELOW_MILLI, FULL_ABOVE_MILLI

ASOF_MEASURES = ("temperature", "wind_speed", "precipitation", "visibility")

# Daily weather that the forecast uses.
FORECAST_WEATHER = ("avg_temperature", "avg_wind_speed", "avg_visibility")
# The daily cycle of a station with few readings is drawn towards none, as if by so many more readings.
CYCLE_PRIOR = 3.0


def bike_rebalancing_sources(filled: DataFrame) -> DataFrame:
    """For each nearly empty station at each time, the closest nearly full station of its network.

    ``filled`` holds cleaned rows with ``fill_milli`` and ``counts_known``; rows of which a count is
    guessed are left out. Equal distances go to the smallest station id. The full stations of a
    network at one time, at most its number of stations, meet the empty ones as one list, so no
    pairs are ever rows.
    """
    known = filled.where(F.col("counts_known") & F.col("station_id").isNotNull() & F.col("timestamp").isNotNull())
    sources = known.where(F.col("fill_milli") > FULL_ABOVE_MILLI).groupBy("timestamp", "reseau").agg(
        F.collect_list(F.struct("latitude", "longitude", "station_id", "bikes_available")).alias("sources"))
    empty = known.where(F.col("fill_milli") < EMPTY_BELOW_MILLI).join(sources, ["timestamp", "reseau"], "left")
    nearest = F.array_min(F.transform("sources", lambda s: F.struct(
        haversine_km(F.col("latitude"), F.col("longitude"), s["latitude"], s["longitude"]).alias("distance_km"),
        s["station_id"].alias("source_id"), s["bikes_available"].alias("source_bikes"))))
    return empty.withColumn("nearest", nearest).select(
        "station_id", "timestamp", "reseau", "nearest.source_id", "nearest.distance_km", "nearest.source_bikes")


def bike_weather_asof(filled: DataFrame, observations: DataFrame) -> DataFrame:
    """Each bike reading with the latest weather observed in its city up to that moment, however old.

    ``observations`` are cleaned weather rows with the ``city`` of their station. Of equal times
    the smallest station id counts, then the smallest year. Readings and observations meet by
    city and hour; what was observed last before an hour comes from a table with one row per
    city and hour. So no task handles a whole city, however long its history.
    """
    bikes = with_nearest_city(filled.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()),
                              "latitude", "longitude").where(F.col("city") != UNKNOWN_CITY)
    seen = F.struct(F.col("station_id").alias("weather_station_id"), F.col("timestamp").alias("observed_at"), *ASOF_MEASURES)
    weather = observations.where(F.col("city").isNotNull() & (F.col("city") != UNKNOWN_CITY)).select(
        "city", "timestamp", F.date_trunc("hour", "timestamp").alias("hour"), "station_id", "year", seen.alias("seen"))
    own = bikes.select("city", "timestamp", F.date_trunc("hour", "timestamp").alias("hour"), "station_id", "fill_ratio")

    def among(table: DataFrame) -> DataFrame:
        """Observations as rows that sort before the readings of their time, the one that counts last."""
        return table.select("city", "hour", "timestamp", F.lit(0).alias("kind"), F.col("station_id").alias("rival"), "year",
                            "seen", F.lit(None).cast("string").alias("station_id"), F.lit(None).cast("double").alias("fill_ratio"))

    order = Window.partitionBy("city", "hour").orderBy(F.desc("timestamp"), "station_id", "year", "seen")
    latest = weather.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == 1).select("city", "hour", "seen")
    hours = own.select("city", "hour").distinct().join(latest, ["city", "hour"], "full")
    before = Window.partitionBy("city").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select("city", "hour", F.last("seen", ignorenulls=True).over(before).alias("seen")).where("seen is not null")
    carried = earlier.select("city", "hour", F.lit(None).cast("timestamp").alias("timestamp"),
                             F.lit(None).cast("string").alias("station_id"), F.lit(None).cast("int").alias("year"), "seen")
    readings = own.select("city", "hour", "timestamp", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("rival"),
                          F.lit(None).cast("int").alias("year"), F.lit(None).cast(weather.schema["seen"].dataType).alias("seen"),
                          "station_id", "fill_ratio")
    rows = readings.unionByName(among(weather)).unionByName(among(carried))
    in_order = Window.partitionBy("city", "hour").orderBy(
        F.asc_nulls_first("timestamp"), "kind", F.desc("rival"), F.desc("year"), F.desc("seen"))
    joined = rows.withColumn("last_seen", F.last("seen", ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where(F.col("kind") == 1)
    return joined.select("station_id", "timestamp", "city", "fill_ratio", "last_seen.*")


def cyclist_exposure(activity: DataFrame, clean: DataFrame, readings: DataFrame) -> DataFrame:
    """Bikes taken per station and day beside the fine-particle level of the closest air sensor within 30 km.

    ``activity`` has one row per station and date, ``clean`` the cleaned station rows (where a station
    stood is read from its first of the day), ``readings`` the cleaned air readings. Stations and
    sensors meet in cubes 30 km wide, so only near ones are compared, whatever city they belong to.
    Equal distances go to the smallest (latitude, longitude). Without a sensor the air columns are null.
    """
    at = F.to_date("timestamp").alias("date")
    places = clean.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()).groupBy("station_id", at).agg(
        F.min_by(F.struct("latitude", "longitude"), "timestamp").alias("place")).select("station_id", "date", "place.*")
    sensors = (readings.where((F.col("pollutant") == "pm25") & valid_point(F.col("latitude"), F.col("longitude")))
               .groupBy("date", F.col("latitude").alias("air_lat"), F.col("longitude").alias("air_lon"))
               .agg(F.avg("value").alias("pm25")))
    near = (places.where(valid_point(F.col("latitude"), F.col("longitude")))
            .withColumn("cube", sphere_cube(F.col("latitude"), F.col("longitude"), CITY_RADIUS_KM))
            .join(sensors.withColumn("cube", F.explode(nearby_cubes(F.col("air_lat"), F.col("air_lon"), CITY_RADIUS_KM))), ["date", "cube"])
            .withColumn("distance_km", haversine_km(F.col("latitude"), F.col("longitude"), F.col("air_lat"), F.col("air_lon")))
            .where(F.col("distance_km") <= CITY_RADIUS_KM)
            .groupBy("station_id", "date").agg(F.min(F.struct("distance_km", "air_lat", "air_lon", "pm25")).alias("closest")))
    return activity.join(near, ["station_id", "date"], "left").select(
        "station_id", "date", "n_taken", "closest.pm25", "closest.distance_km",
        (F.col("closest.pm25") > EPISODE_LIMITS["pm25"]).alias("over_limit"))


def bike_fill_forecast(filled: DataFrame, daily_weather: DataFrame, test_days: int = 7) -> DataFrame:
    """Predict the fullness of every station over the last ``test_days`` dates from the dates before.

    A prediction is the station's mean, plus its daily cycle (a sine wave with a phase of its
    own, fitted by ridge regression), plus a linear effect of the day's weather in its city that
    all stations share. Stations without earlier readings get the overall mean, days without
    weather no weather effect. All sums are aggregated by Spark; only the shared coefficients
    pass through the driver. Returns ``station_id, timestamp, fill_ratio, predicted_fill``.
    """
    hour = F.hour("timestamp") + F.minute("timestamp") / 60
    weather = daily_weather.select("city", F.col("date").alias("day"), *[F.col(c).cast("double") for c in FORECAST_WEATHER])
    rows = (with_nearest_city(filled.where(F.col("station_id").isNotNull() & F.col("timestamp").isNotNull()), "latitude", "longitude")
            .select("station_id", "timestamp", "fill_ratio", "city", F.to_date("timestamp").alias("day"),
                    F.cos(hour * (math.pi / 12)).alias("c"), F.sin(hour * (math.pi / 12)).alias("s")))
    last_day = rows.agg(F.max("day")).first()[0] or datetime.date(1970, 1, 1)
    is_test = F.col("day") > F.lit(last_day - datetime.timedelta(days=test_days))
    past = rows.where(~is_test)

    sums = past.groupBy("station_id").agg(
        F.count("*").alias("n"), *[F.sum(e).alias(name) for name, e in {
            "y": F.col("fill_ratio"), "sum_c": F.col("c"), "sum_s": F.col("s"), "cy": F.col("c") * F.col("fill_ratio"),
            "sy": F.col("s") * F.col("fill_ratio"), "cc": F.col("c") * F.col("c"), "ss": F.col("s") * F.col("s"),
            "cs": F.col("c") * F.col("s")}.items()])
    mean, cc, ss, cs = F.col("y") / F.col("n"), F.col("cc") + CYCLE_PRIOR, F.col("ss") + CYCLE_PRIOR, F.col("cs")
    cr, sr = F.col("cy") - mean * F.col("sum_c"), F.col("sy") - mean * F.col("sum_s")
    stations = sums.select("station_id", mean.alias("mean"), ((ss * cr - cs * sr) / (cc * ss - cs * cs)).alias("by_c"),
                           ((cc * sr - cs * cr) / (cc * ss - cs * cs)).alias("by_s"))
    overall = past.agg(F.avg("fill_ratio")).first()[0]

    def expected(table: DataFrame) -> DataFrame:
        """The rows with their station's mean and cycle, and the weather of their day."""
        known = F.col("mean") + F.col("by_c") * F.col("c") + F.col("by_s") * F.col("s")
        return (table.join(stations, "station_id", "left").join(weather, ["city", "day"], "left")
                .withColumn("expected", F.coalesce(known, F.lit(0.5 if overall is None else overall))))

    effect = F.lit(0.0)
    training = expected(past).na.drop(subset=list(FORECAST_WEATHER)).withColumn("rest", F.col("fill_ratio") - F.col("expected"))
    if not training.isEmpty():
        features = VectorAssembler(inputCols=list(FORECAST_WEATHER), outputCol="features")
        model = LinearRegression(featuresCol="features", labelCol="rest", regParam=0.1, solver="normal").fit(
            features.transform(training.select("rest", *FORECAST_WEATHER)))
        effect = sum((F.col(c) * float(w) for c, w in zip(FORECAST_WEATHER, model.coefficients)), F.lit(float(model.intercept)))
    predicted = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("expected") + F.coalesce(effect, F.lit(0.0))))
    return expected(rows.where(is_test)).select("station_id", "timestamp", "fill_ratio", predicted.alias("predicted_fill"))
