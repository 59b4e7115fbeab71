"""End-to-end jobs: landed files to Silver, Silver to Gold, and the cross-feed table.

Each job takes the landed tables as DataFrames and a :class:`Lake` to write
into, and returns a small DataFrame describing what it wrote, read back from
the written files. Reruns over the same input rewrite the same partitions
and return the same rows. The ``*_query`` wrappers at the end run a job on a
folder of landed tables, writing under the session's shared folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflux.functions.dedup import keep_first
from urbanflux.operators import air as A
from urbanflux.operators import bikes as B
from urbanflux.operators import cross as X
from urbanflux.operators import rejects as R
from urbanflux.operators import weather as W
from urbanflux.plans.layers import NULL_DATE_PARTITION, SILVER_AIR, SILVER_BIKES, SILVER_WEATHER, Lake
from urbanflux.sinks.compaction import compact, data_files
from urbanflux.sinks.documents import read_snapshot_documents, write_snapshot_documents
from urbanflux.sinks.files import overwrite_table, read_layer, write_partitions, write_small_partitions
from urbanflux.sources import air as SA
from urbanflux.sources import bikes as SB
from urbanflux.sources import files as SFL
from urbanflux.sources import weather as SW

log = logging.getLogger(__name__)

AUDIT_STATUSES = ("cleaned", "empty", "failed")


# ---------------------------------------------------------------- weather ingest audit

def ingest_audit(files: DataFrame, lines: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """One status per landed weather file: cleaned, empty or failed, with its cleaned row count.

    Failed: zero bytes, a header that is not decodable text, or a data line
    with more fields than the header. Empty: no STATION or DATE column, or
    no row survives cleaning. ``cleaned`` may give the observations already cleaned from these very
    lines; rows are then counted there, and of the lines only the width is found. Otherwise lines are
    split once, for the width and for what survives: a station and time count once in a file, as the
    cleaner keeps one row of each.
    """
    headers = SW.file_headers(SW.first_lines(lines)).select("file_path", "header_width", "header_unreadable",
                                            ((F.col("pos_station") >= 0) & (F.col("pos_date") >= 0)).alias("has_required"))
    if cleaned is None:
        fields = SW.lines_with_header(lines).select("file_path", "n_fields", SW.field("station").alias("station"),
                                                    W.parse_weather_time(SW.field("date")).alias("timestamp"))
        usable = (F.col("station") != "") & F.col("timestamp").isNotNull()
        found = (fields.groupBy("file_path", F.when(usable, F.struct("station", "timestamp")).alias("observation"))
                 .agg(F.max("n_fields").alias("n_fields")).groupBy("file_path")
                 .agg(F.max("n_fields").alias("max_fields"), F.count("observation").alias("n_clean")))
    else:
        counts = cleaned.groupBy("file_path").agg(F.count("*").alias("n_clean"))
        found = SW.widest_lines(lines).join(counts, "file_path", "left")
    joined = (files.select("file_path", "n_bytes")
              .join(headers, "file_path", "left")
              .join(found, "file_path", "left"))
    failed = ((F.col("n_bytes") == 0) | F.coalesce(F.col("header_unreadable"), F.lit(False))
              | F.coalesce(F.col("max_fields") > F.col("header_width"), F.lit(False)))
    empty = ~F.coalesce(F.col("has_required"), F.lit(False)) | F.coalesce(F.col("n_clean"), F.lit(0)).__eq__(0)
    status = F.when(failed, "failed").when(empty, "empty").otherwise("cleaned")
    return joined.select("file_path", status.alias("status"),
                         F.when(status == "cleaned", F.col("n_clean")).otherwise(F.lit(0)).cast("long").alias("n_rows"))


def ingest_audit_summary(audit: DataFrame) -> DataFrame:
    """Files and cleaned rows per status; every status is listed, with 0 when no file has it."""
    one = audit.agg(*[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in AUDIT_STATUSES],
                    *[F.coalesce(F.sum(F.when(F.col("status") == s, F.col("n_rows"))), F.lit(0)).alias(f"r_{s}")
                      for s in AUDIT_STATUSES])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("status"), F.col(f"n_{s}").cast("long").alias("n_files"),
                 F.col(f"r_{s}").cast("long").alias("n_rows")) for s in AUDIT_STATUSES])))


# ---------------------------------------------------------------- Bronze -> Silver

def write_weather_silver(lines: DataFrame, lake: Lake, first: DataFrame | None = None) -> None:
    """Clean weather lines and write them partitioned by folder year and station, sorted by time.

    ``first`` may give the files' header lines (see :func:`urbanflux.sources.weather.lines_with_header`).
    """
    clean = W.weather_clean_with_source(SW.weather_csv_scan(lines, first)).select(*SILVER_WEATHER.fieldNames())
    write_partitions(clean, lake.silver_weather, ["year", "station_id"], ["timestamp"], whole_layer=True)


def weather_partition_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("year", "station_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_path").alias("n_files"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"))


def weather_bronze_to_silver(spark: SparkSession, files: DataFrame, lines: DataFrame, lake: Lake) -> DataFrame:
    """Clean every landed weather file into Silver and write the per-file audit.

    Returns one row per written (year, station) partition.
    """
    write_weather_silver(lines, lake)
    silver = read_layer(spark, lake.silver_weather, SILVER_WEATHER)
    overwrite_table(ingest_audit(files, lines, silver), lake.weather_audit)
    return weather_partition_summary(silver)


def bike_silver_rows(records: DataFrame) -> DataFrame:
    clean = B.bike_clean_with_source(records)
    day = F.coalesce(F.date_format("timestamp", "yyyy-MM-dd"), F.lit(NULL_DATE_PARTITION))
    return clean.withColumn("date", day).select(*SILVER_BIKES.fieldNames())


def write_bike_silver(records: DataFrame, lake: Lake, by_snapshot: bool = True) -> None:
    """Clean snapshot records and write them partitioned by snapshot date, and by snapshot unless told otherwise."""
    rows = bike_silver_rows(records)
    if by_snapshot:
        write_small_partitions(rows, lake.silver_bikes, ["date", "snapshot_id"], ["station_id"])
    else:
        write_partitions(rows, lake.silver_bikes, ["date"], ["snapshot_id", "station_id"], whole_layer=True)


def bike_bronze_to_silver(spark: SparkSession, records: DataFrame, lake: Lake) -> DataFrame:
    """Clean snapshot records into Silver, partitioned by snapshot date and snapshot.

    Returns, per input snapshot, the rows kept from it and the rows dropped
    (by a rule or as a repeat).
    """
    write_bike_silver(records, lake)
    kept = read_layer(spark, lake.silver_bikes, SILVER_BIKES).groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_rows"))
    seen = records.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("n_in"))
    out = seen.join(kept, "snapshot_id", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("long"))
    return out.select("snapshot_id", "n_rows", (F.col("n_in") - F.col("n_rows")).alias("n_dropped"))


def air_silver_rows(documents: DataFrame) -> DataFrame:
    """Cleaned readings with the document they were kept from, in the Silver layout."""
    rows = A.clean_readings(documents)
    first = keep_first(rows, ["sensor_id", "pollutant", "timestamp"], list(A.READING_KEY))
    return first.select(*SILVER_AIR.fieldNames())


def write_air_silver(documents: DataFrame, lake: Lake, by_document: bool = False) -> None:
    """Clean air documents and write them partitioned by city and date, and by source document if asked for."""
    rows = air_silver_rows(documents)
    if by_document:
        write_small_partitions(rows, lake.silver_air, ["city", "date", "file_path"], ["sensor_id"])
    else:
        write_partitions(rows, lake.silver_air, ["city", "date"], ["sensor_id"], whole_layer=True)


def air_bronze_to_silver(spark: SparkSession, documents: DataFrame, lake: Lake) -> DataFrame:
    """Clean air documents into Silver, partitioned by city and date.

    Returns one row per (city, date) with its reading and sensor counts.
    """
    write_air_silver(documents, lake)
    silver = read_layer(spark, lake.silver_air, SILVER_AIR)
    return silver.groupBy("city", "date").agg(F.count(F.lit(1)).alias("n_rows"),
                                              F.count_distinct("sensor_id").alias("n_sensors"))


def silver_partitions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Row count of every written Silver partition, named by its partition values."""
    weather = read_layer(spark, lake.silver_weather, SILVER_WEATHER).groupBy("year", "station_id").count().select(
        F.lit("weather").alias("layer"), F.concat_ws("/", F.col("year").cast("string"), "station_id").alias("partition"),
        F.col("count").alias("n_rows"))
    bikes = read_layer(spark, lake.silver_bikes, SILVER_BIKES).groupBy("date", "snapshot_id").count().select(
        F.lit("bikes").alias("layer"), F.concat_ws("/", "date", "snapshot_id").alias("partition"),
        F.col("count").alias("n_rows"))
    air = read_layer(spark, lake.silver_air, SILVER_AIR).groupBy("city", "date", "file_path").count().select(
        F.lit("air").alias("layer"),
        F.concat_ws("/", "city", F.col("date").cast("string"), "file_path").alias("partition"),
        F.col("count").alias("n_rows"))
    return weather.unionByName(bikes).unionByName(air)


def compact_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rewrite the cleaned layers into few files ordered by what indicator jobs select: station, time or city.

    The rewritten layers are read with :func:`read_compacted`. Returns each layer's rows, its
    partitions before and its files after; a layer without rows is left out.
    """
    layers = {
        "weather": (lake.silver_weather, SILVER_WEATHER, W.CLEAN_COLUMNS, ("year", "station_id", "timestamp")),
        "bikes": (lake.silver_bikes, SILVER_BIKES, B.CLEAN_COLUMNS, ("timestamp", "station_id")),
        "air": (lake.silver_air, SILVER_AIR, A.CLEAN_COLUMNS, ("city", "date", "sensor_id", "timestamp")),
    }
    before = {row.layer: row.n for row in silver_partitions(spark, lake).groupBy("layer").agg(F.count("*").alias("n")).collect()}
    done = []
    for layer, n_partitions in before.items():
        path, columns, kept, order = layers[layer]
        n_rows, n_files = compact(read_layer(spark, path, columns).select(*kept), data_files(spark, path)[1],
                                  lake.compacted(layer), order)
        done.append((layer, n_rows, n_partitions, n_files))
    return spark.createDataFrame(done, "layer string, n_rows bigint, files_before bigint, files_after bigint")


# ---------------------------------------------------------------- Silver -> Gold

def _gold_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    # No column is needed to count rows, and an empty partitioned table has no file to infer any from.
    parts = [spark.read.schema("none int").parquet(path).select(F.lit(name).alias("table_name")) for name, path in written.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counted = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))
    names = spark.createDataFrame([(n,) for n in written], "table_name string")
    return names.join(counted, "table_name", "left").select(
        "table_name", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


WEATHER_GOLD = ("temperature_anomalies", "weather_correlation", "seasonal_temperature", "extreme_days")
BIKE_GOLD = ("stations_near_empty", "stations_saturated", "station_ranking", "bike_hourly_profile", "city_bike_balance")


def weather_silver_to_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the cleaned weather layer once and overwrite the four weather indicator tables.

    Only the columns that the indicators use are kept between them.
    """
    clean = read_layer(spark, lake.silver_weather, SILVER_WEATHER, skip_unreadable=True).select(
        "timestamp", "temperature", "wind_speed", "pressure", "precipitation", "visibility").persist()
    try:
        tables = {
            "temperature_anomalies": W.temperature_anomalies(clean),
            "weather_correlation": W.weather_correlation(clean),
            "seasonal_temperature": W.seasonal_temperature(clean),
            "extreme_days": W.extreme_days(clean),
        }
        written = {}
        for name, df in tables.items():
            written[name] = lake.gold("weather", name)
            overwrite_table(df, written[name])
    finally:
        clean.unpersist()
    return _gold_counts(spark, written)


def bike_silver_to_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the cleaned bike layer once and overwrite the five bike indicator tables.

    Only the columns that the indicators use are kept between them.
    """
    silver = read_layer(spark, lake.silver_bikes, SILVER_BIKES, skip_unreadable=True)
    filled = B.with_fill(silver.drop("date", "latitude", "longitude", "reseau")).persist()
    try:
        tables = {
            "stations_near_empty": B.stations_near_empty(filled),
            "stations_saturated": B.stations_saturated(filled),
            "station_ranking": B.station_ranking(filled),
            "bike_hourly_profile": B.bike_hourly_profile(filled),
            "city_bike_balance": B.city_bike_balance(filled),
        }
        written = {}
        for name, df in tables.items():
            written[name] = lake.gold("bikes", name)
            overwrite_table(df, written[name])
    finally:
        filled.unpersist()
    return _gold_counts(spark, written)


def air_daily_from_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    clean = read_layer(spark, lake.silver_air, SILVER_AIR, skip_unreadable=True).select(*A.CLEAN_COLUMNS)
    return A.air_daily_wide(A.air_exceedance(A.air_daily_stats(clean)))


def air_silver_to_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Daily wide air table per city, replacing the daily table of every city present."""
    path = lake.gold("air", "air_daily_wide")
    daily = air_daily_from_silver(spark, lake)
    write_partitions(daily, path, ["city"], ["date"])
    return spark.read.schema(daily.schema).parquet(path).select(*A.WIDE_COLUMNS)


def cross_daily(spark: SparkSession, catalog: DataFrame, lake: Lake) -> DataFrame:
    """The cross-feed daily table with defaults, from the three cleaned layers."""
    weather = read_layer(spark, lake.silver_weather, SILVER_WEATHER).select(*W.CLEAN_COLUMNS)
    by_city = W.observations_by_city(weather, W.weather_station_cities(catalog))
    bikes = B.with_fill(read_layer(spark, lake.silver_bikes, SILVER_BIKES).select("snapshot_id", "pos", *B.CLEAN_COLUMNS))
    merged = X.city_daily_merge(air_daily_from_silver(spark, lake), W.city_daily_weather(by_city),
                                B.city_daily_bikes(bikes))
    return X.city_daily_defaults(merged)


def cross_merge_job(spark: SparkSession, catalog: DataFrame, lake: Lake) -> DataFrame:
    """Build and overwrite the cross-feed table, split by city."""
    path = lake.gold("cross", "city_daily")
    daily = cross_daily(spark, catalog, lake)
    overwrite_table(daily, path, ["city"])
    return spark.read.schema(daily.schema).parquet(path).select(*X.CROSS_COLUMNS)


def gold_sink(spark: SparkSession, catalog: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the bike indicators, the daily air table and the cross table (the last two split by city)."""
    bikes = bike_silver_to_gold(spark, lake)
    air_path = lake.gold("sink", "air_daily_wide")
    overwrite_table(air_daily_from_silver(spark, lake), air_path, ["city"])
    cross_path = lake.gold("sink", "city_daily_defaults")
    overwrite_table(cross_daily(spark, catalog, lake), cross_path, ["city"])
    return bikes.unionByName(_gold_counts(spark, {"air_daily_wide": air_path, "city_daily_defaults": cross_path}))


def air_unit_harmonisation(spark: SparkSession, documents: DataFrame, lake: Lake) -> DataFrame:
    """Write readings in µg/m³, the readings left out for their unit, and daily means with their limits.

    Returns the converted readings as written.
    """
    readings = A.readings_in_ugm3(documents)
    path = lake.path("silver", "air_ugm3")
    write_partitions(A.air_unit_harmonisation(readings), path, ["city", "date"], ["sensor_id"], whole_layer=True)
    overwrite_table(readings.where("value is not null and value_ugm3 is null"), lake.path("quarantine", "air_units"))
    converted = spark.read.schema(A.air_unit_harmonisation(readings).schema).parquet(path)
    daily = A.air_exceedance(A.air_daily_stats(converted.withColumn("value", F.col("value_ugm3"))))
    overwrite_table(daily, lake.gold("air", "air_daily_ugm3"))
    return converted.select(*A.UGM3_COLUMNS)


def rejected_records(spark: SparkSession, tables: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Write every record that cleaning drops, with its landed fields as JSON and the reason."""
    rejected = (R.rejected_weather(SW.weather_csv_scan(tables["weather_lines"]))
                .unionByName(R.rejected_bikes(SB.bike_snapshot_scan(tables["bike_snapshots"])))
                .unionByName(R.rejected_air(tables["air_snapshots"])))
    path = lake.path("quarantine", "records")
    overwrite_table(rejected, path, ["feed"])
    return spark.read.schema(rejected.schema).parquet(path).select("feed", "file_path", "record", "reason")


# ---------------------------------------------------------------- Bronze landing

def bike_poll_landing(spark: SparkSession, networks: DataFrame, polls: DataFrame, lake: Lake) -> DataFrame:
    """Land one JSON snapshot document per poll round of the French networks' responses."""
    records = SB.bike_snapshot_flatten(polls, SB.bike_network_filter(networks))
    write_snapshot_documents(records, lake.bronze_velos)
    return landed_documents(spark, lake)


def landed_documents(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per landed snapshot document with its record count."""
    return read_snapshot_documents(spark, lake.bronze_velos).groupBy("snapshot_file").agg(
        F.count(F.lit(1)).alias("n_records"))


# ---------------------------------------------------------------- everything

def urban_daily_refresh(spark: SparkSession, tables: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Run every feed from landed data to the cross-feed table, each step after the layers it reads.

    When cleaning one feed fails, the others are still brought up to date, each as far as it
    depends on no other; the job then fails with the first error, so that nobody takes old
    tables for new ones. Returns the row count of every written indicator and cross table.
    """
    bike_poll_landing(spark, tables["bike_networks"], tables["bike_network_polls"], lake)
    feeds = {
        "weather": (lambda: write_weather_silver(tables["weather_lines"], lake), lambda: weather_silver_to_gold(spark, lake)),
        "bikes": (lambda: write_bike_silver(SB.bike_snapshot_scan(tables["bike_snapshots"]), lake),
                  lambda: bike_silver_to_gold(spark, lake)),
        "air": (lambda: write_air_silver(tables["air_snapshots"], lake), lambda: air_silver_to_gold(spark, lake)),
    }
    cleaned, results, failures = set(), {}, []
    for feed, (clean, aggregate) in feeds.items():
        try:
            clean()
            cleaned.add(feed)
            results[feed] = aggregate()
        except Exception as error:
            log.exception("the %s feed failed; other feeds continue", feed)
            failures.append((feed, error))
    silver = read_layer(spark, lake.silver_weather, SILVER_WEATHER) if "weather" in cleaned else None
    overwrite_table(ingest_audit(tables["weather_files"], tables["weather_lines"], silver), lake.weather_audit)
    if failures:
        raise RuntimeError(f"not refreshed: {', '.join(feed for feed, _ in failures)} and the cross-feed table") from failures[0][1]
    air = results.pop("air")
    cross = cross_merge_job(spark, tables["station_catalog"], lake)
    counts = spark.createDataFrame([], "table_name string, n_rows bigint")
    for r in results.values():
        counts = counts.unionByName(r)
    extra = (air.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("air_daily_wide").alias("table_name"), "n_rows")
             .unionByName(cross.agg(F.count(F.lit(1)).alias("n_rows"))
                          .select(F.lit("city_daily_defaults").alias("table_name"), "n_rows")))
    return counts.unionByName(extra)


def landed_files_refresh(spark: SparkSession, root: str, catalog: DataFrame, lake: Lake) -> DataFrame:
    """From the landed files under ``root`` to the cleaned layers and the cross-feed table.

    Files that hold no document are listed in the quarantine and stop nothing. The bike layer is
    split by date alone: the join reads all of it, and a file per snapshot takes longer to open than to read.
    """
    overwrite_table(SFL.unreadable_documents(spark, root).hint("rebalance"), lake.path("quarantine", "unreadable_files"))
    write_weather_silver(SFL.weather_file_lines(spark, root), lake, SFL.weather_file_headers(spark, root))
    write_bike_silver(SFL.bike_file_scan(spark, root), lake, by_snapshot=False)
    write_air_silver(SFL.air_file_documents(spark, root), lake)
    return cross_merge_job(spark, catalog, lake)


def read_air_silver_city(spark: SparkSession, lake: Lake, city: str) -> DataFrame:
    """One city's cleaned air readings, read from that city's folders only (partition pruning)."""
    return (read_layer(spark, lake.silver_air, SILVER_AIR).filter(F.col("city") == city)
            .select(*A.CLEAN_COLUMNS))


def air_silver_cities(spark: SparkSession, lake: Lake) -> DataFrame:
    """Distinct cities of the cleaned air layer, from its folder names."""
    return read_layer(spark, lake.silver_air, SILVER_AIR).select("city").distinct()
