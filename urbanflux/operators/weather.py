"""Weather cleaning and indicators.

Decoding packed ISD groups, typed and deduplicated observations, and the
indicator tables: monthly temperature anomalies, the measure correlation
matrix, seasonal summaries and extreme days. Means and sums of one-decimal
measures are computed on exact integer tenths so results do not depend on
the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflux import config as C
from urbanflux.functions.dedup import keep_first
from urbanflux.functions.geo import UNKNOWN_CITY, seal, with_nearest_city
from urbanflux.functions.numeric import half_even_quotient, safe_corr, tenths
from urbanflux.functions.text import integer_field
from urbanflux.functions.timeparse import parse_weather_time
from urbanflux.sources.weather import station_key

MEASURES = ("temperature", "wind_direction", "wind_speed", "pressure", "precipitation", "visibility")
CLEAN_COLUMNS = ("year", "station_id", "timestamp", *MEASURES)


# Output name, packed group and place in it of every integer that the measures are made of.
PACKED = (("_t", "tmp", 0), ("_wd", "wnd", 0), ("_ws", "wnd", 3), ("_p", "slp", 0), ("_r", "aa1", 1), ("_v", "vis", 0))


def decoded(scan: DataFrame, *kept: str) -> DataFrame:
    """The columns ``kept`` and the six typed measures of the packed groups TMP, WND, SLP, AA1 and VIS.

    Sentinels for a missing value: TMP +9999, WND direction 999 and speed
    9999, SLP 99999, AA1 depth 9999, VIS 999999. When either wind field is
    unreadable both wind measures are null; a sentinel nulls only its own.
    Each group is split once for each of its integers, before these are compared.
    """
    integers = seal(scan, *[integer_field(F.col(group), place).alias(out) for out, group, place in PACKED])
    t, wd, ws, p, r, v = (F.col(out) for out, _, _ in PACKED)
    wind_ok = wd.isNotNull() & ws.isNotNull()
    return integers.select(
        *kept,
        F.when(t != 9999, t / 10.0).alias("temperature"),
        F.when(wind_ok & (wd != 999), wd.try_cast("int")).alias("wind_direction"),
        F.when(wind_ok & (ws != 9999), ws / 10.0).alias("wind_speed"),
        F.when(p != 99999, p / 10.0).alias("pressure"),
        F.when(r != 9999, r / 10.0).alias("precipitation"),
        F.when(v != 999999, v.try_cast("int")).alias("visibility"),
    )


def weather_decode(scan: DataFrame) -> DataFrame:
    """Typed measures for every scanned raw record, keyed by file and line."""
    return decoded(scan, "file_path", "line_no")


def weather_clean_with_source(scan: DataFrame) -> DataFrame:
    """Cleaned observations that still carry ``file_path`` and ``line_no``.

    Rows without a station or a valid ``YYYY-MM-DDTHH:MM:SS`` time are
    dropped; within one file a repeated station and time keeps its lowest
    line. Repeats across files are kept.
    """
    timed = seal(scan.where("station <> ''"), parse_weather_time(F.col("date")).alias("timestamp")).where(F.col("timestamp").isNotNull())
    typed = decoded(timed.withColumnRenamed("station", "station_id"), "file_path", "line_no", "year", "station_id", "timestamp")
    return keep_first(typed, ["file_path", "station_id", "timestamp"], ["line_no"])


def weather_clean(scan: DataFrame) -> DataFrame:
    """The cleaned weather observation table (year is the file's folder year)."""
    return weather_clean_with_source(scan).select(*CLEAN_COLUMNS)


def temperature_anomalies(clean: DataFrame, n_sigma: float = 2.0) -> DataFrame:
    """Readings more than ``n_sigma`` sample deviations from their calendar month's mean.

    Month statistics pool all stations and years. Readings are first
    reduced to a histogram of (year, month, temperature) -> count, with
    partial aggregation on the map side; temperatures carry one decimal, so
    the histogram has at most a few thousand rows per month whatever the
    number of readings. Month statistics (a window over that small table,
    sums over exact tenths) and the anomalous readings are derived from it,
    so the observations are read once and never joined back.
    """
    hist = (clean.filter(F.col("temperature").isNotNull())
            .groupBy(F.year("timestamp").alias("year"), F.month("timestamp").alias("month"), "temperature")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("t10", tenths(F.col("temperature"))))
    month = Window.partitionBy("month")
    cnt = F.sum("n").over(month)
    s = F.sum(F.col("n") * F.col("t10")).over(month).cast("decimal(38,0)")
    ss = F.sum(F.col("n") * F.col("t10") * F.col("t10")).over(month).cast("decimal(38,0)")
    with_stats = hist.select("*", cnt.alias("cnt"), s.alias("s"), ss.alias("ss")).filter(F.col("cnt") >= 2)
    mu = (F.col("s") / F.col("cnt") / 10.0).cast("double")
    sigma = F.sqrt(((F.col("ss") * F.col("cnt") - F.col("s") * F.col("s")) / (F.col("cnt") * (F.col("cnt") - 1)))
                   .cast("double")) / 10.0
    flagged = with_stats.filter((F.col("temperature") < mu - n_sigma * sigma) | (F.col("temperature") > mu + n_sigma * sigma))
    return flagged.groupBy("year", "month").agg(
        F.sum("n").alias("n_anomalies"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        (F.sum(F.col("n") * F.col("t10")) / F.sum("n") / 10.0).alias("avg_temp"),
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "n_anomalies", "min_temp", "max_temp", "avg_temp")


CORRELATION_MEASURES = ("temperature", "wind_speed", "pressure", "visibility")


def correlation_matrix(df: DataFrame, variables, listwise: bool) -> DataFrame:
    """Pearson correlation matrix, one row per variable and one column per variable.

    ``listwise`` drops a row missing any variable from every pair; otherwise
    each pair uses the rows where both are present. A coefficient is null
    with fewer than two rows or a constant variable. All pairs are computed
    in one aggregation (partial on the map side) and the matrix is mirrored.
    """
    variables = list(variables)
    src = df.select(*[F.col(v).cast("double").alias(v) for v in variables])
    if listwise:
        src = src.dropna(how="any")
    pairs = {}
    aggs = []
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            if j < i:
                continue
            name = f"c_{i}_{j}"
            pairs[(i, j)] = pairs[(j, i)] = name
            aggs.append(safe_corr(F.col(a), F.col(b)).alias(name))
    one_row = src.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(a).alias("variable"), *[F.col(pairs[(i, j)]).alias(b) for j, b in enumerate(variables)])
        for i, a in enumerate(variables)
    ])
    return one_row.select(F.inline(rows))


def weather_correlation(clean: DataFrame) -> DataFrame:
    """4 x 4 correlation of temperature, wind speed, pressure and visibility (listwise)."""
    return correlation_matrix(clean, CORRELATION_MEASURES, listwise=True)


def season_of(month) -> F.Column:
    """Meteorological season label of a month number."""
    expr = None
    for label, months in C.SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def seasonal_temperature(clean: DataFrame) -> DataFrame:
    """Temperature summary per calendar year and season (December stays in its own year)."""
    t = clean.filter(F.col("temperature").isNotNull()).select(
        F.year("timestamp").alias("year"), season_of(F.month("timestamp")).alias("season"),
        "temperature", tenths(F.col("temperature")).alias("t10"))
    return t.groupBy("year", "season").agg(
        (F.sum("t10") / F.count("*") / 10.0).alias("avg_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.count("*").alias("n_readings"),
    ).select(F.col("year").cast("int"), "season", "avg_temp", "min_temp", "max_temp", "n_readings")


EXTREME_FLAGS = ("frost", "heat", "storm", "heavy_rain", "fog")


def daily_extremes(clean: DataFrame, keys=("date",)) -> DataFrame:
    """Daily weather extremes over all stations of each group of ``keys``.

    Measures are over non-null values; rain is summed (0 when all are
    null). A flag compared with a null measure is false. Only days with at
    least one flag are returned.
    """
    obs = clean.withColumn("date", F.to_date("timestamp"))
    daily = obs.groupBy(*keys).agg(
        F.max("temperature").alias("max_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("wind_speed").alias("max_wind"),
        (F.coalesce(F.sum(tenths(F.col("precipitation"))), F.lit(0)) / 10.0).alias("total_precip"),
        F.min("visibility").alias("min_visibility"),
    )
    flags = {
        "frost": F.col("min_temp") < C.FROST_BELOW_C,
        "heat": F.col("max_temp") > C.HEAT_ABOVE_C,
        "storm": F.col("max_wind") > C.STORM_WIND_ABOVE_MS,
        "heavy_rain": F.col("total_precip") > C.HEAVY_RAIN_ABOVE_MM,
        "fog": F.col("min_visibility") < C.FOG_VISIBILITY_BELOW_M,
    }
    out = daily.select("*", *[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in flags.items()])
    any_flag = F.lit(False)
    for name in EXTREME_FLAGS:
        any_flag = any_flag | F.col(name)
    return out.withColumn("is_extreme", any_flag).filter(F.col("is_extreme"))


def extreme_days(clean: DataFrame) -> DataFrame:
    """Extreme weather days over all stations together."""
    return daily_extremes(clean, ("date",))


def anomaly_calendar(anomalies: DataFrame) -> DataFrame:
    """Year x month grid of anomaly counts (``m1``..``m12``, null for an empty month)."""
    return anomalies.groupBy("year").agg(*[
        F.sum(F.when(F.col("month") == m, F.col("n_anomalies"))).alias(f"m{m}") for m in range(1, 13)
    ])


def anomalies_by_month(anomalies: DataFrame) -> DataFrame:
    """Anomaly counts per month and year, ordered by month then year."""
    return (anomalies.groupBy("month", "year").agg(F.sum("n_anomalies").alias("n_anomalies"))
            .orderBy("month", "year"))


SEASON_ORDER = tuple(label for label, _ in C.SEASONS)


def seasonal_series(seasonal: DataFrame) -> DataFrame:
    """Seasonal summary with accent-free labels, ordered by year then season."""
    plain = F.translate(F.col("season"), "Éé", "Ee")
    order = F.array_position(F.array(*[F.lit(s) for s in SEASON_ORDER]), F.col("season")).cast("int")
    return (seasonal.select("year", plain.alias("season"), order.alias("season_order"),
                            "avg_temp", "min_temp", "max_temp", "n_readings")
            .orderBy("year", "season_order"))


def extreme_type_counts(extremes: DataFrame) -> DataFrame:
    """Number of extreme days per kind of extreme (a day may count under several)."""
    counts = extremes.agg(*[F.count_if(F.col(f)).alias(f) for f in EXTREME_FLAGS])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("extreme_type"), F.col(f).cast("long").alias("n_days")) for f in EXTREME_FLAGS
    ])))


def extremes_by_year(extremes: DataFrame) -> DataFrame:
    """Number of extreme days per year and kind."""
    return extremes.groupBy(F.year("date").cast("int").alias("year")).agg(
        *[F.count_if(F.col(f)).cast("long").alias(f) for f in EXTREME_FLAGS])


def weather_station_cities(catalog: DataFrame) -> DataFrame:
    """Every catalogued station key (as in STATION fields) with its nearest city centre.

    When one key has several coordinate pairs, the first in ascending
    (lat, lon) order wins (pairs with coordinates before missing ones).
    """
    keyed = catalog.select(station_key(F.col("usaf"), F.col("wban")).alias("station_id"), "lat", "lon")
    first = keyed.groupBy("station_id").agg(F.min(F.struct(
        F.col("lat").isNull().alias("lat_missing"), F.col("lat"), F.col("lon").isNull().alias("lon_missing"),
        F.col("lon"))).alias("p"))
    placed = first.select("station_id", F.col("p.lat").alias("latitude"), F.col("p.lon").alias("longitude"))
    return with_nearest_city(placed, "latitude", "longitude")


def observations_by_city(clean: DataFrame, station_cities: DataFrame) -> DataFrame:
    """Cleaned observations of stations placed in a city; others dropped.

    The station table has one row per catalogued station, a size set by the
    catalogue and not by the observations. Spark broadcasts it when its
    measured size is under the broadcast threshold and falls back to a
    shuffle join above it.
    """
    placed = station_cities.filter(F.col("city") != UNKNOWN_CITY).select("station_id", "city")
    return clean.join(placed, "station_id", "inner")


def city_daily_weather(by_city: DataFrame) -> DataFrame:
    """Daily weather per city with extreme flags and the gap from the month's normal.

    Means are exact (integer tenths) and rounded half to even to one decimal,
    visibility to a whole metre. Flags and the anomaly use unrounded means.
    The anomaly subtracts the mean of the city's daily means over the same
    calendar month of every year, a window over the small daily table.
    """
    obs = by_city.select("city", F.to_date("timestamp").alias("date"), "temperature",
                         tenths(F.col("temperature")).alias("t10"), "wind_speed",
                         tenths(F.col("wind_speed")).alias("w10"), tenths(F.col("pressure")).alias("p10"),
                         F.col("visibility").cast("long").alias("vis"))
    daily = obs.groupBy("city", "date").agg(
        F.sum("t10").alias("s_t"), F.count("t10").alias("n_t"),
        F.max("temperature").alias("max_temperature"), F.min("temperature").alias("min_temperature"),
        F.sum("w10").alias("s_w"), F.count("w10").alias("n_w"), F.max("wind_speed").alias("max_wind_speed"),
        F.sum("p10").alias("s_p"), F.count("p10").alias("n_p"),
        F.sum("vis").alias("s_v"), F.count("vis").alias("n_v"))
    exact_t = F.when(F.col("n_t") > 0, F.col("s_t") / F.col("n_t") / 10.0)
    exact_w = F.when(F.col("n_w") > 0, F.col("s_w") / F.col("n_w") / 10.0)
    # Decimals, so that a gap of exactly 0.05 is a tie and not a shade more or less.
    decimal_t = F.when(F.col("n_t") > 0, F.col("s_t").cast("decimal(18,0)") / F.col("n_t").cast("decimal(18,0)") / 10)
    decimal_t = decimal_t.cast("decimal(20,14)")
    normal = F.avg("decimal_t").over(Window.partitionBy("city", F.month("date")))
    with_exact = daily.withColumns({"exact_t": exact_t, "exact_w": exact_w, "decimal_t": decimal_t})
    return with_exact.select(
        "city", "date",
        (half_even_quotient(F.col("s_t"), F.col("n_t")) / 10.0).alias("avg_temperature"),
        "max_temperature", "min_temperature",
        (half_even_quotient(F.col("s_w"), F.col("n_w")) / 10.0).alias("avg_wind_speed"),
        "max_wind_speed",
        (half_even_quotient(F.col("s_p"), F.col("n_p")) / 10.0).alias("avg_pressure"),
        half_even_quotient(F.col("s_v"), F.col("n_v")).cast("double").alias("avg_visibility"),
        F.coalesce(F.col("exact_t") > C.CITY_HOT_ABOVE_C, F.lit(False)).alias("is_extreme_hot"),
        F.coalesce(F.col("exact_t") < C.CITY_COLD_BELOW_C, F.lit(False)).alias("is_extreme_cold"),
        F.coalesce(F.col("exact_w") > C.CITY_WIND_ABOVE_MS, F.lit(False)).alias("is_extreme_wind"),
        F.bround(F.round(F.col("decimal_t") - normal, 10), 1).cast("double").alias("temp_anomaly"),
    )


def city_extreme_days(by_city: DataFrame) -> DataFrame:
    """Extreme weather days per city, from the stations placed in each city."""
    return daily_extremes(by_city, ("city", "date"))


def station_hour_coverage(clean: DataFrame) -> DataFrame:
    """Per station and calendar year (UTC): how many hours of the year have an observation.

    ``n_hours`` counts distinct clock hours with at least one reading,
    ``expected_hours`` is the length of the year in hours (8760 or 8784),
    ``coverage`` their ratio, and ``n_observations`` the readings behind it.
    Gaps bias daily means, so low coverage flags stations to weigh or drop.
    """
    hours = clean.select("station_id", F.year("timestamp").alias("year"),
                         F.date_trunc("hour", "timestamp").alias("hour"))
    agg = hours.groupBy("station_id", "year").agg(
        F.count_distinct("hour").alias("n_hours"), F.count(F.lit(1)).alias("n_observations"))
    year_start = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    next_start = F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    expected = (F.datediff(next_start, year_start) * 24).cast("long")
    return agg.select("station_id", F.col("year").cast("int"), "n_hours", expected.alias("expected_hours"),
                      (F.col("n_hours") / expected).alias("coverage"), "n_observations")


def city_weather_coverage(by_city: DataFrame) -> DataFrame:
    """Per city and UTC date: stations reporting and readings behind the daily weather means.

    A daily mean over one station is less trustworthy than one over ten; this
    table sits beside the city-level daily weather to tell them apart.
    """
    return by_city.groupBy("city", F.to_date("timestamp").alias("date")).agg(
        F.count_distinct("station_id").alias("n_stations"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count("temperature").alias("n_temperature"))


def temperature_normals(clean: DataFrame) -> DataFrame:
    """The 10th, 50th and 90th percentile of each station's temperatures per day of the year, over all years.

    Percentiles come from sketches that tasks build and merge: each is a temperature that
    occurred, off by at most a thousandth of the readings in rank. 29 February is a day of its own.
    """
    shares = F.percentile_approx("temperature", [0.1, 0.5, 0.9], 1000)
    return (clean.where(F.col("temperature").isNotNull())
            .groupBy("station_id", F.month("timestamp").alias("month"), F.dayofmonth("timestamp").alias("day"))
            .agg(F.count("*").alias("n_readings"), F.size(F.collect_set(F.year("timestamp"))).cast("bigint").alias("n_years"),
                 shares.alias("p"))
            .select("station_id", "month", "day", "n_readings", "n_years",
                    *[F.col("p")[k].alias(name) for k, name in enumerate(("p10", "p50", "p90"))]))
