"""Jobs run on a folder of landed tables, writing under the session's shared folder.

Each function takes a session and the folder holding the landed tables and
runs one job (see :mod:`urbanflux.plans.jobs`) into its own lake folder
(``<shared>/urbanflux-lake/<input>-<hash>/<job>``), returning what the job
reports. Running the same function again rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflux.operators import air as A
from urbanflux.operators import bikes as B
from urbanflux.operators import weather as W
from urbanflux.plans import jobs as J
from urbanflux.plans.layers import SILVER_AIR, SILVER_BIKES, SILVER_WEATHER, Lake
from urbanflux.sinks.documents import write_snapshot_documents
from urbanflux.sinks.files import read_layer
from urbanflux.session import apply_required_conf, lake_dir
from urbanflux.sources import bikes as SB
from urbanflux.sources.tables import LANDED_TABLES, load
from urbanflux.streaming import weather as SWI


def _setup(spark: SparkSession, base: str, job: str) -> Lake:
    apply_required_conf(spark)
    return Lake(lake_dir(spark, base, job))


def weather_bronze_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Landed weather files to the Silver weather layer and the ingest audit."""
    lake = _setup(spark, base, "weather_bronze_to_silver")
    return J.weather_bronze_to_silver(spark, load(spark, base, "weather_files"), load(spark, base, "weather_lines"), lake)


def bike_bronze_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Landed bike snapshots to the Silver bike layer."""
    lake = _setup(spark, base, "bike_bronze_to_silver")
    return J.bike_bronze_to_silver(spark, SB.bike_snapshot_scan(load(spark, base, "bike_snapshots")), lake)


def air_bronze_to_silver(spark: SparkSession, base: str) -> DataFrame:
    """Landed air documents to the Silver air layer."""
    lake = _setup(spark, base, "air_bronze_to_silver")
    return J.air_bronze_to_silver(spark, load(spark, base, "air_snapshots"), lake)


def weather_clean(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned weather layer, written by folder year and station and read back."""
    lake = _setup(spark, base, "weather_clean")
    J.write_weather_silver(load(spark, base, "weather_lines"), lake)
    return read_layer(spark, lake.silver_weather, SILVER_WEATHER).select(*W.CLEAN_COLUMNS)


def bike_clean(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned bike layer, written by date and snapshot and read back."""
    lake = _setup(spark, base, "bike_clean")
    J.write_bike_silver(SB.bike_snapshot_scan(load(spark, base, "bike_snapshots")), lake)
    return read_layer(spark, lake.silver_bikes, SILVER_BIKES).select(*B.CLEAN_COLUMNS)


def air_clean(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned air layer, written by city and date and read back."""
    lake = _setup(spark, base, "air_clean")
    J.write_air_silver(load(spark, base, "air_snapshots"), lake)
    return read_layer(spark, lake.silver_air, SILVER_AIR).select(*A.CLEAN_COLUMNS)


def silver_partitioned_sink(spark: SparkSession, base: str) -> DataFrame:
    """Write all three Silver layers and list every written partition with its row count."""
    lake = _setup(spark, base, "silver_partitioned_sink")
    _clean_all(spark, base, lake, by_document=True)
    return J.silver_partitions(spark, lake)


def cleaned_layer_compaction(spark: SparkSession, base: str) -> DataFrame:
    """Write all three Silver layers in small partitions, then rewrite each into few ordered files."""
    lake = _setup(spark, base, "cleaned_layer_compaction")
    _clean_all(spark, base, lake, by_document=True)
    return J.compact_silver(spark, lake)


def ingest_audit(spark: SparkSession, base: str) -> DataFrame:
    """Cleaning status of every landed weather file."""
    apply_required_conf(spark)
    return J.ingest_audit(load(spark, base, "weather_files"), load(spark, base, "weather_lines"))


def ingest_audit_summary(spark: SparkSession, base: str) -> DataFrame:
    """Number of landed weather files and cleaned rows per status."""
    return J.ingest_audit_summary(ingest_audit(spark, base))


def weather_silver_to_gold(spark: SparkSession, base: str) -> DataFrame:
    """Clean the weather files, then overwrite the four weather indicator tables from Silver."""
    lake = _setup(spark, base, "weather_silver_to_gold")
    J.write_weather_silver(load(spark, base, "weather_lines"), lake)
    return J.weather_silver_to_gold(spark, lake)


def bike_silver_to_gold(spark: SparkSession, base: str) -> DataFrame:
    """Clean the bike snapshots, then overwrite the five bike indicator tables from Silver."""
    lake = _setup(spark, base, "bike_silver_to_gold")
    J.bike_bronze_to_silver(spark, SB.bike_snapshot_scan(load(spark, base, "bike_snapshots")), lake)
    return J.bike_silver_to_gold(spark, lake)


def air_silver_to_gold(spark: SparkSession, base: str) -> DataFrame:
    """Clean the air documents, then overwrite each city's daily air table from Silver."""
    lake = _setup(spark, base, "air_silver_to_gold")
    J.air_bronze_to_silver(spark, load(spark, base, "air_snapshots"), lake)
    return J.air_silver_to_gold(spark, lake)


def _clean_all(spark: SparkSession, base: str, lake: Lake, by_document: bool = False) -> None:
    J.write_weather_silver(load(spark, base, "weather_lines"), lake)
    J.write_bike_silver(SB.bike_snapshot_scan(load(spark, base, "bike_snapshots")), lake)
    J.write_air_silver(load(spark, base, "air_snapshots"), lake, by_document)


def cross_merge_job(spark: SparkSession, base: str) -> DataFrame:
    """Clean all feeds, then build and overwrite the cross-feed table per city."""
    lake = _setup(spark, base, "cross_merge_job")
    _clean_all(spark, base, lake)
    return J.cross_merge_job(spark, load(spark, base, "station_catalog"), lake)


def gold_sink(spark: SparkSession, base: str) -> DataFrame:
    """Clean all feeds, then overwrite the bike, air and cross indicator tables."""
    lake = _setup(spark, base, "gold_sink")
    _clean_all(spark, base, lake)
    return J.gold_sink(spark, load(spark, base, "station_catalog"), lake)


def bronze_json_sink(spark: SparkSession, base: str) -> DataFrame:
    """Land one JSON snapshot document per poll round of the French networks."""
    lake = _setup(spark, base, "bronze_json_sink")
    records = SB.bike_snapshot_flatten(load(spark, base, "bike_network_polls"),
                                       SB.bike_network_filter(load(spark, base, "bike_networks")))
    write_snapshot_documents(records, lake.bronze_velos)
    return J.landed_documents(spark, lake)


def bike_poll_landing(spark: SparkSession, base: str) -> DataFrame:
    """Whole bike collection job: filter networks, flatten responses, land snapshot documents."""
    lake = _setup(spark, base, "bike_poll_landing")
    return J.bike_poll_landing(spark, load(spark, base, "bike_networks"), load(spark, base, "bike_network_polls"), lake)


def urban_daily_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Every feed from landed data through Silver and Gold to the cross-feed table."""
    lake = _setup(spark, base, "urban_daily_refresh")
    tables = {name: load(spark, base, name) for name in LANDED_TABLES}
    return J.urban_daily_refresh(spark, tables, lake)


def layer_union_scan(spark: SparkSession, base: str) -> DataFrame:
    """Write the Silver bike layer, then read every file of it back as one table by column name."""
    lake = _setup(spark, base, "layer_union_scan")
    J.bike_bronze_to_silver(spark, SB.bike_snapshot_scan(load(spark, base, "bike_snapshots")), lake)
    return read_layer(spark, lake.silver_bikes, SILVER_BIKES, skip_unreadable=True).select(*B.CLEAN_COLUMNS)


def city_partition_scan(spark: SparkSession, base: str, city: str = "lyon") -> DataFrame:
    """Write the Silver air layer, then read one city's readings from its own folders."""
    lake = _setup(spark, base, "city_partition_scan")
    J.air_bronze_to_silver(spark, load(spark, base, "air_snapshots"), lake)
    return J.read_air_silver_city(spark, lake, city)


def weather_incremental_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Clean landed weather files incrementally, oldest first, stopping once and resuming.

    The first call commits two batches and stops; the second resumes after
    the last committed file and finishes. A batch is a fifth of the files. The result is the per-partition
    summary of the cleaned layer, the same as a single full run.
    """
    lake = _setup(spark, base, "weather_incremental_ingest")
    files, lines = load(spark, base, "weather_files"), load(spark, base, "weather_lines")
    batch_files = files.count() // 5 + 1
    SWI.ingest_pending(spark, files, lines, lake, batch_files=batch_files, max_batches=2)
    SWI.ingest_pending(spark, files, lines, lake, batch_files=batch_files)
    return SWI.silver_summary(spark, lake)


def air_unit_harmonisation(spark: SparkSession, base: str) -> DataFrame:
    """Air readings converted to µg/m³, with daily means and limits drawn from them."""
    lake = _setup(spark, base, "air_unit_harmonisation")
    return J.air_unit_harmonisation(spark, load(spark, base, "air_snapshots"), lake)


def rejected_records(spark: SparkSession, base: str) -> DataFrame:
    """Every weather, bike and air record that cleaning drops, with the reason."""
    lake = _setup(spark, base, "rejected_records")
    return J.rejected_records(spark, {name: load(spark, base, name) for name in
                                      ("weather_lines", "bike_snapshots", "air_snapshots")}, lake)
