"""Air-quality cleaning and daily indicators.

Readings are flattened from nested documents, mapped to the five tracked
pollutants, filtered to plausible values, given a UTC time and a city, and
deduplicated. Daily tables are then one aggregation per city and day, and
the index, rankings and profiles are projections of that small table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflux import config as C
from urbanflux.functions.dedup import keep_first
from urbanflux.functions.geo import UNKNOWN_CITY, city_in_text, seal, with_nearest_city
from urbanflux.functions.numeric import varies
from urbanflux.functions.timeparse import parse_iso_utc
from urbanflux.sources.air import flatten_locations, folder_date

CLEAN_COLUMNS = ("sensor_id", "pollutant", "timestamp", "value", "unit", "latitude", "longitude", "city", "date")
WIDE_COLUMNS = ("city", "date", *[f"avg_{p}" for p in C.POLLUTANTS], "pollution_episode_flag")
READING_KEY = ("file_path", "loc_pos", "sensor_pos")


def pollutant_by_substring(name, pollutants=C.POLLUTANTS) -> F.Column:
    """First tracked pollutant found inside the lower-cased, dot-free name; else null.

    So ``PM2.5`` is pm25 and ``co2`` is co, while ``nox`` and ``so2`` match nothing.
    """
    text = F.replace(F.lower(name), F.lit("."), F.lit(""))
    expr = None
    for p in pollutants:
        cond = text.contains(p)
        expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
    return expr


def pollutant_by_name(name, pollutants=C.POLLUTANTS) -> F.Column:
    """Tracked pollutant equal to the lower-cased, trimmed, dot-free name; else null."""
    text = F.replace(F.trim(F.lower(name)), F.lit("."), F.lit(""))
    return F.when(text.isin(*pollutants), text)


def air_pollutant_normalize(flat: DataFrame) -> DataFrame:
    """Readings of a tracked pollutant (substring matching), keyed by reading position."""
    return (flat.select(*READING_KEY, pollutant_by_substring(F.col("parameter_name")).alias("pollutant"))
            .filter(F.col("pollutant").isNotNull()))


def air_pollutant_exact_match(flat: DataFrame) -> DataFrame:
    """Readings of a tracked pollutant (exact name matching), keyed by reading position."""
    return (flat.select(*READING_KEY, pollutant_by_name(F.col("parameter_name")).alias("pollutant"))
            .filter(F.col("pollutant").isNotNull()))


def plausible_value(value, low: float = C.AIR_VALUE_MIN, high: float = C.AIR_VALUE_MAX) -> F.Column:
    """True for a non-null value in [low, high]; units are not converted."""
    return value.isNotNull() & (value >= low) & (value <= high)


def air_value_filter(flat: DataFrame) -> DataFrame:
    """Readings with a plausible value."""
    return flat.filter(plausible_value(F.col("value"))).select(*READING_KEY, "value")


def reading_time(datetime_text, path) -> F.Column:
    """UTC reading time to the second, or midnight UTC of the document's folder date."""
    return F.coalesce(parse_iso_utc(datetime_text), F.to_timestamp(folder_date(path)))


def air_time_normalize(flat: DataFrame) -> DataFrame:
    """Every reading with its normalised UTC timestamp."""
    return flat.select(*READING_KEY, reading_time(F.col("datetime"), F.col("file_path")).alias("timestamp"))


def _located(documents: DataFrame, use_locality: bool = True) -> DataFrame:
    """One row per location of every document, with its ``city``.

    The city is the nearest centre within the radius (``unknown`` when none);
    with ``use_locality``, an unknown city falls back to a centre named in the
    locality text, else null. It is computed once per location, before the
    sensors are exploded: a per-document step with no shuffle.
    """
    locs = documents.select("file_path", F.posexplode("results").alias("loc_pos", "loc")).select(
        "file_path", F.col("loc_pos").cast("int"), "loc",
        F.col("loc.location.coordinates.latitude").alias("__lat"),
        F.col("loc.location.coordinates.longitude").alias("__lon"))
    near = with_nearest_city(locs, "__lat", "__lon", "__near")
    if use_locality:
        city = F.when(F.col("__near") != UNKNOWN_CITY, F.col("__near")).otherwise(city_in_text(F.col("loc.location.locality")))
    else:
        city = F.col("__near")
    return seal(near, city.alias("city")).drop("__lat", "__lon", "__near")


def flatten_with_city(documents: DataFrame, use_locality: bool = True, landed_location: bool = False) -> DataFrame:
    """Flattened readings (as :func:`air_flatten`) with the city of their location.

    ``landed_location`` adds ``location``, the location as landed, in JSON.
    """
    located = _located(documents, use_locality)
    if landed_location:
        return flatten_locations(located.withColumn("location", F.to_json("loc.location")), ("city", "location"))
    return flatten_locations(located, ("city",))


def nearest_city_of_locations(documents: DataFrame) -> DataFrame:
    """Each distinct location position with its nearest centre (or unknown)."""
    flat = flatten_with_city(documents, use_locality=False)
    return flat.select("location_id", "latitude", "longitude", "city").distinct()


def city_locality_fallback(documents: DataFrame) -> DataFrame:
    """Each distinct location with a city by distance or by locality name; others dropped."""
    flat = flatten_with_city(documents)
    return (flat.select("location_id", "latitude", "longitude", "locality", "city").distinct()
            .filter(F.col("city").isNotNull()))


def value_in_ugm3(pollutant, value, unit) -> F.Column:
    """A reading in µg/m³; null for a null value or a unit that can't be converted.

    Gases convert from ppb and ppm, particles don't. Products are taken in decimals, so
    that 0.0123 ppm and 12.3 ppb give the same result.
    """
    name = F.translate(F.lower(F.trim(unit)), "\u00b5\u03bc\u00b3", "uu3")
    factor = None
    for gas, per_ppb in C.UGM3_PER_PPB.items():
        for text, times in (("ppb", 1), ("ppm", 1000)):
            per_unit = F.lit(Decimal(str(per_ppb)) * times).cast("decimal(9,4)")
            here = (pollutant == gas) & (name == text)
            factor = F.when(here, per_unit) if factor is None else factor.when(here, per_unit)
    exact = value.try_cast("decimal(27,20)") * factor
    return F.when(name == "ug/m3", value).otherwise(F.coalesce(exact.cast("double"), value * factor.cast("double")))


def readings_in_ugm3(documents: DataFrame) -> DataFrame:
    """Readings of a tracked pollutant, by exact name, in a city, with ``value_ugm3``; null where the unit can't be converted."""
    rows = flatten_with_city(documents).select(
        *READING_KEY, F.col("sensor_id").cast("string").alias("sensor_id"),
        pollutant_by_name(F.col("parameter_name")).alias("pollutant"),
        reading_time(F.col("datetime"), F.col("file_path")).alias("timestamp"), "value", "unit", "city")
    rows = rows.where(F.col("pollutant").isNotNull() & F.col("city").isNotNull())
    return rows.select("*", F.to_date("timestamp").alias("date"),
                       value_in_ugm3(F.col("pollutant"), F.col("value"), F.col("unit")).alias("value_ugm3"))


UGM3_COLUMNS = ("sensor_id", "pollutant", "timestamp", "city", "date", "value", "unit", "value_ugm3")


def air_unit_harmonisation(readings: DataFrame) -> DataFrame:
    """Each (sensor, pollutant, time) once, with a plausible value in µg/m³."""
    kept = readings.where(plausible_value(F.col("value_ugm3")))
    return keep_first(kept, ["sensor_id", "pollutant", "timestamp"], list(READING_KEY)).select(*UGM3_COLUMNS)


def clean_readings(documents: DataFrame, pollutant_rule=pollutant_by_substring) -> DataFrame:
    """Every reading that survives cleaning, before deduplication, with its source position.

    Tracked pollutant, plausible value, a city by distance or locality, and
    the UTC reading time (or the document's folder date); ``date`` is the
    UTC date of that time.
    """
    placed = flatten_with_city(documents)
    rows = placed.select(
        *READING_KEY,
        F.col("sensor_id").cast("string").alias("sensor_id"),
        pollutant_rule(F.col("parameter_name")).alias("pollutant"),
        reading_time(F.col("datetime"), F.col("file_path")).alias("timestamp"),
        "value", "unit", "latitude", "longitude", "city",
    )
    rows = rows.filter(F.col("pollutant").isNotNull() & plausible_value(F.col("value")) & F.col("city").isNotNull())
    return rows.withColumn("date", F.to_date("timestamp"))


def air_clean(documents: DataFrame, pollutant_rule=pollutant_by_substring) -> DataFrame:
    """The cleaned reading table from landed documents: each (sensor, pollutant, time) once.

    Repeats across documents and within one are removed; the kept row is the
    one with the smallest (file_path, loc_pos, sensor_pos).
    """
    rows = clean_readings(documents, pollutant_rule)
    first = keep_first(rows, ["sensor_id", "pollutant", "timestamp"], list(READING_KEY))
    return first.select(*CLEAN_COLUMNS)


def air_clean_per_document(documents: DataFrame, pollutant_rule=pollutant_by_substring) -> DataFrame:
    """Cleaned readings deduplicated inside each document only (repeats across documents stay)."""
    rows = clean_readings(documents, pollutant_rule)
    first = keep_first(rows, ["file_path", "sensor_id", "pollutant", "timestamp"], ["loc_pos", "sensor_pos"])
    return first.select("file_path", *CLEAN_COLUMNS)


# Readings are summed as decimals (the shortest decimal text of each double), so a
# daily mean does not depend on the order in which Spark adds partial sums.
EXACT_VALUE = "decimal(22,18)"
# Daily means are turned back into decimals this wide before dividing by a limit.
EXACT_MEAN = "decimal(30,16)"


def air_daily_stats(clean: DataFrame) -> DataFrame:
    """Per city, date and pollutant: mean over readings (exact), maximum and reading count."""
    exact_mean = F.avg(F.col("value").cast(EXACT_VALUE)).cast("double")
    return clean.groupBy("city", "date", "pollutant").agg(
        exact_mean.alias("avg_value"), F.max("value").alias("max_value"),
        F.count("*").alias("measurement_count"))


def exceeded(pollutant, avg_value, limits=C.EPISODE_LIMITS) -> F.Column:
    """True when the daily mean is strictly above the pollutant's episode limit."""
    limit = None
    for p, v in limits.items():
        limit = F.when(pollutant == p, F.lit(v)) if limit is None else limit.when(pollutant == p, F.lit(v))
    return F.coalesce(avg_value > limit, F.lit(False))


def air_exceedance(stats: DataFrame) -> DataFrame:
    """Daily means flagged when above their episode limit (never for o3 and co)."""
    return stats.select("city", "date", "pollutant", "avg_value",
                        exceeded(F.col("pollutant"), F.col("avg_value")).alias("threshold_exceeded"))


def air_daily_wide(exceedance: DataFrame) -> DataFrame:
    """One row per city and day: each pollutant's mean and the episode flag.

    A pivot over the fixed pollutant list written as conditional aggregates,
    so the output schema never depends on which pollutants were seen.
    """
    return exceedance.groupBy("city", "date").agg(
        *[F.max(F.when(F.col("pollutant") == p, F.col("avg_value"))).alias(f"avg_{p}") for p in C.POLLUTANTS],
        F.bool_or("threshold_exceeded").alias("pollution_episode_flag"))


def episode_days(exceedance: DataFrame) -> DataFrame:
    """City-days with an episode and the exceeding pollutants in fixed order."""
    flagged = exceedance.groupBy("city", "date").agg(*[
        F.bool_or((F.col("pollutant") == p) & F.col("threshold_exceeded")).alias(p) for p in C.EPISODE_LIMITS
    ])
    names = F.filter(F.array(*[F.when(F.col(p), F.lit(p)) for p in C.EPISODE_LIMITS]), lambda x: x.isNotNull())
    return (flagged.select("city", "date", names.alias("pollutants"))
            .filter(F.size("pollutants") > 0)
            .withColumn("n_pollutants", F.size("pollutants").cast("int")))


def city_label(city) -> F.Column:
    """City name with only its first character upper-cased."""
    return F.concat(F.upper(F.substring(city, 1, 1)), F.substr(city, F.lit(2)))


def percent_of_limit(mean, limit: float) -> F.Column:
    """``mean / limit x 100`` rounded half to even to one decimal, in decimal arithmetic.

    The mean is taken at its shortest decimal text, so a mean of 13.2225
    against 15 gives exactly 88.15 and rounds to 88.2.
    """
    exact = mean.cast(EXACT_MEAN) / F.lit(int(limit) if float(limit).is_integer() else limit) * F.lit(100)
    return F.bround(exact, 1).cast("double")


def air_quality_index(wide: DataFrame, limits=C.INDEX_LIMITS) -> DataFrame:
    """Each pollutant mean as a percent of its limit (1 decimal) and the largest as the index."""
    city = F.lower(F.trim(F.col("city")))
    ratios = [percent_of_limit(F.col(f"avg_{p}"), limits[p]).alias(f"{p}_ratio") for p in C.POLLUTANTS]
    out = wide.select(city.alias("city"), city_label(city).alias("city_label"),
                      *[c for c in WIDE_COLUMNS if c != "city"], *ratios)
    return out.withColumn("aqi_score", F.greatest(*[F.col(f"{p}_ratio") for p in C.POLLUTANTS]))


def severity_band(score) -> F.Column:
    """Index band: low up to 50, moderate up to 100, high above."""
    return F.when(score <= 50, "low").when(score <= 100, "moderate").otherwise("high")


def city_worst_day(index: DataFrame) -> DataFrame:
    """Each city's highest-index day (earliest on ties) and its band.

    A grouped max over (score, earliest date) instead of a ranking window,
    so each city is reduced on the map side.
    """
    rows = index.filter(F.col("aqi_score").isNotNull())
    best = rows.groupBy("city").agg(F.max(F.struct(
        F.col("aqi_score"), (-F.unix_date("date")).alias("neg_day"), F.col("date"), F.col("city_label"))).alias("b"))
    return best.select("city", F.col("b.city_label").alias("city_label"), F.col("b.date").alias("date"),
                       F.col("b.aqi_score").alias("aqi_score"), severity_band(F.col("b.aqi_score")).alias("band"))


def _limit_lookup(pollutant, limits) -> F.Column:
    expr = None
    for p, v in limits.items():
        expr = F.when(pollutant == p, F.lit(float(v))) if expr is None else expr.when(pollutant == p, F.lit(float(v)))
    return expr


def _label_lookup(pollutant) -> F.Column:
    expr = None
    for p, v in C.POLLUTANT_LABELS.items():
        expr = F.when(pollutant == p, F.lit(v)) if expr is None else expr.when(pollutant == p, F.lit(v))
    return expr


DISPLAY_POLLUTANTS = ("pm25", "pm10", "no2", "o3")


def _stack(index: DataFrame, ids, pollutants) -> DataFrame:
    return index.unpivot(list(ids), [f"avg_{p}" for p in pollutants], "measure", "value").withColumn(
        "pollutant", F.regexp_replace("measure", "^avg_", ""))


def air_long_format(index: DataFrame) -> DataFrame:
    """Daily means of four pollutants stacked with label and limit, nulls kept."""
    long = _stack(index, ["city_label", "date"], DISPLAY_POLLUTANTS)
    return long.select(
        "city_label", "date", _label_lookup(F.col("pollutant")).alias("label"), "value",
        _limit_lookup(F.col("pollutant"), C.INDEX_LIMITS).alias("limit"),
    ).orderBy(F.col("label").asc(), F.col("value").desc_nulls_last())


def air_limit_profile(index: DataFrame) -> DataFrame:
    """Per city-day and pollutant, the unrounded percent of its index limit."""
    long = _stack(index, ["city", "date"], C.POLLUTANTS)
    return long.select("city", "date", "pollutant",
                       (F.col("value") / _limit_lookup(F.col("pollutant"), C.INDEX_LIMITS) * 100.0).alias("percent"))


def air_zscores(index: DataFrame) -> DataFrame:
    """Each pollutant mean standardised over all city-days: (x - mean) / (sample sd + 1e-9).

    A pollutant whose means are all equal gets 0, or null with a single mean.
    Means and deviations are scalar subqueries: Spark computes the one-row
    statistics first and uses them as constants, with no join.
    """
    stats = index.agg(F.struct(*[F.avg(f"avg_{p}").alias(f"m_{p}") for p in C.POLLUTANTS],
                               *[F.stddev_samp(f"avg_{p}").alias(f"s_{p}") for p in C.POLLUTANTS],
                               *[varies(F.col(f"avg_{p}")).alias(f"v_{p}") for p in C.POLLUTANTS]).alias("st"))
    st = stats.scalar()
    cols = [(F.when(st[f"v_{p}"], F.col(f"avg_{p}") - st[f"m_{p}"]).otherwise(F.col(f"avg_{p}") * 0.0)
             / (st[f"s_{p}"] + F.lit(1e-9))).alias(f"z_{p}") for p in C.POLLUTANTS]
    return index.select("city_label", "date", *cols)


def aqi_ranking(index: DataFrame, direction: str = "desc", n: int | None = None) -> DataFrame:
    """City-days ordered by index (nulls last), with the five means and an episode label.

    ``n`` keeps only the first rows, for a top-k report.
    """
    order = F.col("aqi_score").desc_nulls_last() if direction == "desc" else F.col("aqi_score").asc_nulls_last()
    out = index.select("city_label", "date", *[f"avg_{p}" for p in C.POLLUTANTS], "aqi_score",
                       F.when(F.col("pollution_episode_flag"), "EPISODE").otherwise("OK").alias("episode_label"))
    out = out.orderBy(order)
    return out.limit(n) if n is not None else out


def air_coverage(wide: DataFrame) -> DataFrame:
    """Row count and exact distinct city count of the daily air table."""
    return wide.agg(F.count("*").alias("n_rows"), F.count_distinct("city").alias("n_cities"))


def air_map_points(index: DataFrame) -> DataFrame:
    """Map markers per city-day and pollutant: display coordinates and a size scaled by the limit."""
    lat = lon = None
    for city, (a, b) in C.MAP_COORDINATES.items():
        cond = F.col("city") == city
        lat = F.when(cond, F.lit(a)) if lat is None else lat.when(cond, F.lit(a))
        lon = F.when(cond, F.lit(b)) if lon is None else lon.when(cond, F.lit(b))
    long = _stack(index, ["city", "city_label", "date"], DISPLAY_POLLUTANTS)
    limit = _limit_lookup(F.col("pollutant"), C.INDEX_LIMITS)
    raw = F.col("value") / limit * 40.0 + 8.0
    size = F.when(F.col("value").isNotNull(), F.least(F.greatest(raw, F.lit(8.0)), F.lit(80.0)))
    return long.select("city", "city_label", "date", lat.alias("lat"), lon.alias("lon"),
                       _label_lookup(F.col("pollutant")).alias("label"), "value", limit.alias("limit"),
                       size.alias("size"))


def dominant_pollutant(profile: DataFrame) -> DataFrame:
    """Per city, the pollutant with the highest mean percent of its limit (earlier pollutant on ties)."""
    order = F.array_position(F.array(*[F.lit(p) for p in C.POLLUTANTS]), F.col("pollutant"))
    per = profile.filter(F.col("percent").isNotNull()).groupBy("city", "pollutant").agg(
        F.avg("percent").alias("mean_percent"), F.count("*").alias("n_days"))
    best = per.groupBy("city").agg(F.max(F.struct(
        F.col("mean_percent"), (-order).alias("neg_order"), F.col("pollutant"), F.col("n_days"))).alias("b"))
    return best.select("city", F.col("b.pollutant").alias("pollutant"),
                       F.col("b.mean_percent").alias("mean_percent"), F.col("b.n_days").alias("n_days"))


def pollution_daily_change(stats: DataFrame) -> DataFrame:
    """Change of each pollutant's daily mean since the previous day with data, per city."""
    w = Window.partitionBy("city", "pollutant").orderBy("date")
    prev_date = F.lag("date").over(w)
    prev_avg = F.lag("avg_value").over(w)
    return stats.select("city", "pollutant", "date", "avg_value",
                        prev_date.alias("prev_date"), prev_avg.alias("prev_avg"),
                        (F.col("avg_value") - prev_avg).alias("change"))
