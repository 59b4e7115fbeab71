"""Invariants of the physical plans: shuffles the jobs rely on, pruning and pushdown."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from urbanflux.operators import weather as W
from urbanflux.plans import air, bikes, weather
from urbanflux.sources.tables import load
from urbanflux.sources.weather import weather_csv_scan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weather_cleaning_shuffles_typed_columns_only(spark, data_root):
    few = load(spark, str(data_root / "sf0.001"), "weather_lines").where("file_path like '%2026%'").limit(50)
    lines = spark.createDataFrame(few.collect(), few.schema)  # read by as many tasks as there are cores
    plan = _plan(W.weather_clean(weather_csv_scan(lines)))
    exchanges = re.findall(r" Exchange hashpartitioning\(([^)]*)\)", plan)
    # Header lines by file (aggregation) and parsed observations by their key.
    assert len(exchanges) == 2 and any("timestamp" in e for e in exchanges)
    assert "WindowGroupLimit" in plan


def test_lines_read_by_one_task_are_split_by_several(spark, data_root):
    lines = load(spark, str(data_root / "sf0.001"), "weather_lines")
    assert lines.rdd.getNumPartitions() == 1
    tasks = weather_csv_scan(lines).groupBy(F.spark_partition_id()).count().count()
    assert tasks == spark.sparkContext.defaultParallelism


def test_many_weather_files_are_joined_by_shuffle(spark, data_root, monkeypatch):
    from urbanflux.sources import weather as source

    folder = str(data_root / "sf0.001")
    few = weather.weather_clean(spark, folder)
    monkeypatch.setattr(source, "MAX_BROADCAST_FILES", 3)
    many = weather.weather_clean(spark, folder)
    assert "ShuffledHashJoin" in _plan(many) and "BroadcastHashJoin" not in _plan(many)
    assert few.exceptAll(many).isEmpty() and many.exceptAll(few).isEmpty()


def test_unused_columns_are_not_read(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(bikes.city_bike_balance(spark, str(data_root / "sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "station_name" not in schema and "reseau" not in schema and "landed_at" not in schema


def test_city_filter_prunes_partitions(spark, data_root, tmp_path):
    from urbanflux.plans import jobs as J
    from urbanflux.plans.layers import Lake

    lake = Lake(str(tmp_path / "lake"))
    J.air_bronze_to_silver(spark, load(spark, str(data_root / "sf0.001"), "air_snapshots"), lake)
    plan = _plan(J.read_air_silver_city(spark, lake, "paris"))
    assert re.search(r"PartitionFilters: \[[^\]]*city[^\]]*paris", plan)


def test_daily_tables_do_not_collect_to_one_task(spark, data_root):
    plan = _plan(air.air_zscores(spark, str(data_root / "sf0.001")))
    # Statistics come from a scalar subquery, not a global window or a cross join.
    assert "Subquery" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
