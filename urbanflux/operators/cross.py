"""Cross-feed daily table and the statistics drawn from it.

The three daily tables (air, weather, bikes) are one row per city and day,
so they stay small however long the history is; joining them is a
shuffle of a few rows per city-day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflux import config as C
from urbanflux.functions.numeric import varies
from urbanflux.operators.air import WIDE_COLUMNS, air_quality_index
from urbanflux.operators.weather import correlation_matrix

WEATHER_DAILY_COLUMNS = ("avg_temperature", "max_temperature", "min_temperature", "avg_wind_speed",
                         "max_wind_speed", "avg_pressure", "avg_visibility", "is_extreme_hot",
                         "is_extreme_cold", "is_extreme_wind", "temp_anomaly")
BIKE_DAILY_COLUMNS = ("avg_usage_pressure", "critical_stations_count")
CROSS_COLUMNS = (*WIDE_COLUMNS, *WEATHER_DAILY_COLUMNS, *BIKE_DAILY_COLUMNS)

CROSS_CORRELATION_VARIABLES = ("avg_temperature", "avg_wind_speed", "avg_pressure", "avg_visibility",
                               "avg_pm25", "avg_pm10", "avg_no2", "avg_usage_pressure",
                               "critical_stations_count")


def city_daily_merge(air_wide: DataFrame, weather_daily: DataFrame, bikes_daily: DataFrame) -> DataFrame:
    """Every air city-day with that day's weather and bike measures (null when absent)."""
    w = weather_daily.select("city", "date", *WEATHER_DAILY_COLUMNS)
    b = bikes_daily.select("city", "date", *BIKE_DAILY_COLUMNS)
    return (air_wide.select(*WIDE_COLUMNS)
            .join(w, ["city", "date"], "left")
            .join(b, ["city", "date"], "left")
            .select(*CROSS_COLUMNS))


def city_daily_defaults(merged: DataFrame, defaults=C.CROSS_DEFAULTS) -> DataFrame:
    """The merged table with the documented defaults filled in; other nulls stay."""
    cols = []
    for c in CROSS_COLUMNS:
        if c in defaults:
            cols.append(F.coalesce(F.col(c), F.lit(defaults[c])).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


def cross_correlation(daily: DataFrame) -> DataFrame:
    """9 x 9 Pearson matrix over city-days, each pair over rows where both are present."""
    return correlation_matrix(daily, CROSS_CORRELATION_VARIABLES, listwise=False)


def usage_temperature_fit(daily: DataFrame) -> DataFrame:
    """Per city, the least-squares line of usage pressure on mean temperature."""
    rows = daily.filter(F.col("avg_temperature").isNotNull() & F.col("avg_usage_pressure").isNotNull())
    y, x = F.col("avg_usage_pressure"), F.col("avg_temperature")
    return rows.groupBy("city").agg(
        F.when(varies(x), F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))).alias("slope"),
        F.regr_avgy(y, x).alias("avg_y"), F.regr_avgx(y, x).alias("avg_x"),
        F.count("*").alias("n_points"),
    ).select("city", "slope", (F.col("avg_y") - F.col("slope") * F.col("avg_x")).alias("intercept"), "n_points")


def wind_pm25_pairs(daily: DataFrame) -> DataFrame:
    """City-days with both mean wind speed and PM2.5."""
    return daily.filter(F.col("avg_wind_speed").isNotNull() & F.col("avg_pm25").isNotNull()).select(
        "city", "date", "avg_wind_speed", "avg_pm25")


def calm_day_episode_share(merged: DataFrame, calm_below: float = 3.0) -> DataFrame:
    """Share of episode days among calm days (mean wind below ``calm_below``) and windier days."""
    rows = merged.filter(F.col("avg_wind_speed").isNotNull())
    cls = F.when(F.col("avg_wind_speed") < calm_below, "calm").otherwise("windy")
    agg = rows.groupBy(cls.alias("wind_class")).agg(
        F.count("*").alias("n_days"), F.count_if(F.col("pollution_episode_flag")).alias("n_episode_days"))
    return agg.withColumn("episode_share", F.col("n_episode_days") / F.col("n_days"))


def hot_day_ozone(merged: DataFrame, hot_above: float = 25.0) -> DataFrame:
    """Mean ozone on hot days (mean temperature above ``hot_above``) versus milder days."""
    rows = merged.filter(F.col("avg_temperature").isNotNull() & F.col("avg_o3").isNotNull())
    cls = F.when(F.col("avg_temperature") > hot_above, "hot").otherwise("mild")
    return rows.groupBy(cls.alias("temp_class")).agg(F.count("*").alias("n_days"), F.avg("avg_o3").alias("avg_o3"))


def _usage_by(rows: DataFrame, cls, name: str) -> DataFrame:
    return rows.groupBy(cls.alias(name)).agg(
        F.count("*").alias("n_days"), F.avg("avg_usage_pressure").alias("avg_usage_pressure"),
        F.avg("critical_stations_count").alias("avg_critical"))


def bike_usage_by_weather(merged: DataFrame, low_c: float = 15.0, high_c: float = 22.0,
                          wind_below: float = 6.0) -> DataFrame:
    """Bike usage in comfortable weather (mild and light wind) versus other weather."""
    rows = merged.filter(F.col("avg_temperature").isNotNull() & F.col("avg_wind_speed").isNotNull()
                         & F.col("avg_usage_pressure").isNotNull())
    comfortable = (F.col("avg_temperature") >= low_c) & (F.col("avg_temperature") <= high_c) & (F.col("avg_wind_speed") < wind_below)
    return _usage_by(rows, F.when(comfortable, "comfortable").otherwise("other"), "weather_class")


def bike_usage_during_episodes(merged: DataFrame) -> DataFrame:
    """Bike usage on pollution-episode days versus other days."""
    rows = merged.filter(F.col("avg_usage_pressure").isNotNull())
    return _usage_by(rows, F.col("pollution_episode_flag"), "pollution_episode_flag")


def city_rain_days(weather_by_city: DataFrame) -> DataFrame:
    """Per city and UTC date: rainy (some precipitation above 0) or dry (readings present, all 0).

    Days with no precipitation reading are left out.
    """
    rows = weather_by_city.filter(F.col("precipitation").isNotNull())
    agg = rows.groupBy("city", F.to_date("timestamp").alias("date")).agg(
        F.bool_or(F.col("precipitation") > 0).alias("rain"), F.bool_and(F.col("precipitation") == 0).alias("dry"))
    cls = F.when(F.col("rain"), "rainy").when(F.col("dry"), "dry")
    return agg.select("city", "date", cls.alias("rain_class")).filter(F.col("rain_class").isNotNull())


def bike_usage_in_rain(bikes_daily: DataFrame, rain_days: DataFrame) -> DataFrame:
    """Bike usage on rainy versus dry city-days."""
    rows = bikes_daily.join(rain_days, ["city", "date"], "inner")
    return _usage_by(rows, F.col("rain_class"), "rain_class")


def pollution_episode_periods(merged: DataFrame) -> DataFrame:
    """Runs of consecutive episode days per city, with weather and bike use beside the usual levels.

    A date without a row ends a run. The usual levels are the means over the city's days
    outside all runs. Dates less their rank are equal exactly within a run, so one window
    over the small daily table finds them.
    """
    measures = {"temperature": "avg_temperature", "wind_speed": "avg_wind_speed", "usage_pressure": "avg_usage_pressure"}
    peak = air_quality_index(merged.select(*WIDE_COLUMNS)).select("city", "date", "aqi_score")
    rank = F.row_number().over(Window.partitionBy("city").orderBy("date"))
    periods = (merged.where("pollution_episode_flag").join(peak, ["city", "date"])
               .withColumn("run", F.date_sub("date", rank)).groupBy("city", "run").agg(
                   F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("n_days"),
                   F.max("aqi_score").alias("peak_aqi"), *[F.avg(c).alias(c) for c in measures.values()]))
    usual = merged.where(~F.coalesce("pollution_episode_flag", F.lit(False))).groupBy("city").agg(
        *[F.avg(c).alias(f"usual_{name}") for name, c in measures.items()])
    return periods.join(usual, "city", "left").select(
        "city", "start_date", "end_date", "n_days", "peak_aqi", *measures.values(), *[f"usual_{name}" for name in measures])


def interaction_periods(merged: DataFrame, days: int = 30, min_days: int = 10) -> DataFrame:
    """How bike use, fine particles and weather moved together in each city over the last ``days`` dates.

    For every city and date, three correlations over the dates that end there, and the mean of
    their absolute values. One needs ``min_days`` dates with both measures, neither of them constant.
    """
    window = Window.partitionBy("city").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)

    def moved(a: str, b: str) -> Column:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        both_vary = (F.min(x).over(window) < F.max(x).over(window)) & (F.min(y).over(window) < F.max(y).over(window))
        r = F.covar_pop(x, y).over(window) / (F.stddev_pop(x).over(window) * F.stddev_pop(y).over(window))
        return F.when((F.count(x).over(window) >= min_days) & both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))

    names = {"wind_pm25": ("avg_wind_speed", "avg_pm25"), "temperature_usage": ("avg_temperature", "avg_usage_pressure"),
             "pm25_usage": ("avg_pm25", "avg_usage_pressure")}
    found = merged.select("city", "date", *[moved(*pair).alias(name) for name, pair in names.items()])
    return found.withColumn("strength", sum(F.abs(F.col(name)) for name in names) / 3)
