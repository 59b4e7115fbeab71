"""Round trips of the writing jobs and streams: files written, read back, rerun."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import same_rows
from urbanflux.operators import bikes as B
from urbanflux.plans import air, bikes, jobs as J, runs, weather
from urbanflux.operators import weather as W
from urbanflux.plans.layers import SILVER_BIKES, SILVER_WEATHER, Lake
from urbanflux.sinks.documents import read_snapshot_documents, write_snapshot_documents
from urbanflux.sinks.files import read_layer, write_partitions
from urbanflux.sources import bikes as SB
from urbanflux.sources.tables import load
from urbanflux.streaming import ingest as SI
from urbanflux.streaming import weather as SWI


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture()
def lake(tmp_path):
    return Lake(str(tmp_path / f"lake-{uuid.uuid4().hex[:6]}"))


def test_bike_silver_round_trip_and_rerun(spark, folder, lake):
    records = SB.bike_snapshot_scan(load(spark, folder, "bike_snapshots"))
    first = J.bike_bronze_to_silver(spark, records, lake).collect()
    again = J.bike_bronze_to_silver(spark, records, lake).collect()
    assert same_rows(first, again)[0]
    back = read_layer(spark, lake.silver_bikes, SILVER_BIKES).select(*B.CLEAN_COLUMNS)
    assert same_rows(back.collect(), bikes.bike_clean(spark, folder).collect())[0]
    n_in = records.count()
    assert sum(r["n_rows"] + r["n_dropped"] for r in first) == n_in


def test_layer_scan_skips_unreadable_files_and_fills_missing_columns(spark, lake):
    path = lake.silver_bikes
    rows = spark.createDataFrame([("2024-01-01", "snap_a", 0, "s1", 3)],
                                 "date string, snapshot_id string, pos int, station_id string, bikes_available int")
    write_partitions(rows, path, ["date", "snapshot_id"])
    narrow = spark.createDataFrame([("2024-01-01", "snap_b", 1, "s2")],
                                   "date string, snapshot_id string, pos int, station_id string")
    write_partitions(narrow, path, ["date", "snapshot_id"])
    # A made-up file that is not Parquet, standing for a truncated upload.
    target = Path(path) / "date=2024-01-01" / "snapshot_id=snap_c"
    target.mkdir(parents=True)
    (target / "part-bad.parquet").write_bytes(b"not a parquet file")
    got = sorted((r["station_id"], r["bikes_available"]) for r in read_layer(spark, path, SILVER_BIKES, skip_unreadable=True).collect())
    assert got == [("s1", 3), ("s2", None)]


def test_snapshot_documents_round_trip(spark, folder, lake):
    records = SB.bike_snapshot_flatten(load(spark, folder, "bike_network_polls"),
                                       SB.bike_network_filter(load(spark, folder, "bike_networks")))
    write_snapshot_documents(records, lake.bronze_velos)
    back = read_snapshot_documents(spark, lake.bronze_velos)
    expected = records.select(F.concat(F.lit("velos/snapshot_"), "timestamp", F.lit(".json")).alias("snapshot_file"),
                              "network_id", "pos", *SB.SNAPSHOT_RECORD_FIELDS)
    ordered = expected.withColumn(
        "pos", F.row_number().over(Window.partitionBy("snapshot_file").orderBy("network_id", "pos")) - 1)
    assert same_rows(back.collect(), ordered.drop("network_id").collect())[0]


def test_air_city_partitions(spark, folder, lake):
    J.air_bronze_to_silver(spark, load(spark, folder, "air_snapshots"), lake)
    cities = {r["city"] for r in J.air_silver_cities(spark, lake).collect()}
    clean = air.air_clean(spark, folder)
    assert cities == {r["city"] for r in clean.select("city").distinct().collect()}
    lyon = J.read_air_silver_city(spark, lake, "lyon")
    plan = lyon._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "lyon" in plan
    assert same_rows(lyon.collect(), clean.filter("city = 'lyon'").collect())[0]
    assert J.read_air_silver_city(spark, lake, "nowhere").count() == 0


def test_weather_jobs_match_queries(spark, folder, lake):
    files, lines = load(spark, folder, "weather_files"), load(spark, folder, "weather_lines")
    summary = J.weather_bronze_to_silver(spark, files, lines, lake).collect()
    clean = weather.weather_clean(spark, folder)
    assert sum(r["n_rows"] for r in summary) == clean.count()
    gold = {r["table_name"]: r["n_rows"] for r in J.weather_silver_to_gold(spark, lake).collect()}
    assert gold == {"temperature_anomalies": weather.temperature_anomalies(spark, folder).count(),
                    "weather_correlation": 4,
                    "seasonal_temperature": weather.seasonal_temperature(spark, folder).count(),
                    "extreme_days": weather.extreme_days(spark, folder).count()}


def test_weather_incremental_equals_full_run(spark, folder, lake, tmp_path):
    files, lines = load(spark, folder, "weather_files"), load(spark, folder, "weather_lines")
    assert SWI.ingest_pending(spark, files, lines, lake, batch_files=3, max_batches=2) == 2
    SWI.ingest_pending(spark, files, lines, lake, batch_files=5)
    assert SWI.ingest_pending(spark, files, lines, lake, batch_files=5) == 0
    full = Lake(str(tmp_path / "full"))
    expected = J.weather_bronze_to_silver(spark, files, lines, full).collect()
    assert same_rows(SWI.silver_summary(spark, lake).collect(), expected)[0]


def test_ingest_audit_statuses(spark):
    # Made-up landed files: a good one, an empty one, header only, binary junk, no DATE, a row wider than its header.
    header = '"STATION","DATE","TMP"'
    files = {
        "meteo/bronze/2024/good.csv": [header, '"A","2024-01-01T00:00:00","+0010,1"'],
        "meteo/bronze/2024/zero.csv": [],
        "meteo/bronze/2024/head.csv": [header],
        "meteo/bronze/2024/junk.csv": ["\u0001�\u0002garbage"],
        "meteo/bronze/2024/nodate.csv": ['"STATION","TMP"', '"A","+0010,1"'],
        "meteo/bronze/2024/wide.csv": [header, '"A","2024-01-01T00:00:00","+0010,1","extra"'],
    }
    lines = spark.createDataFrame([(p, i, line) for p, ls in files.items() for i, line in enumerate(ls)],
                                  "file_path string, line_no long, line string")
    landed = spark.createDataFrame([(p, 0 if not ls else 100, dt.datetime(2024, 1, 1)) for p, ls in files.items()],
                                   "file_path string, n_bytes long, landed_at timestamp")
    got = {r["file_path"].split("/")[-1]: (r["status"], r["n_rows"]) for r in J.ingest_audit(landed, lines).collect()}
    assert got == {"good.csv": ("cleaned", 1), "zero.csv": ("failed", 0), "head.csv": ("empty", 0),
                   "junk.csv": ("failed", 0), "nodate.csv": ("empty", 0), "wide.csv": ("failed", 0)}
    summary = {r["status"]: (r["n_files"], r["n_rows"]) for r in J.ingest_audit_summary(J.ingest_audit(landed, lines)).collect()}
    assert summary == {"cleaned": (1, 1), "empty": (2, 0), "failed": (3, 0)}


def test_bike_stream_restarts_and_replays(spark, folder, tmp_path):
    landed = load(spark, folder, "bike_snapshots").select(*SI.BIKE_LANDED.fieldNames())
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    halves = landed.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.mode("append").parquet(landing)
    SI.start_bike_stream(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    halves[1].write.mode("append").parquet(landing)
    # The first half lands a second time, as a re-delivered file would.
    halves[0].write.mode("append").parquet(landing)
    SI.start_bike_stream(spark, landing, table, ckpt, max_files_per_trigger=2).awaitTermination()
    got = SI.read_bike_stream_table(spark, table).collect()
    assert same_rows(got, bikes.bike_clean(spark, folder).collect())[0]


def test_air_stream_matches_batch(spark, folder, tmp_path):
    landed = load(spark, folder, "air_snapshots").select(*SI.AIR_LANDED.fieldNames())
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    for part in landed.randomSplit([0.3, 0.3, 0.4], seed=3):
        part.write.mode("append").parquet(landing)
        SI.start_air_stream(spark, landing, table, ckpt, max_files_per_trigger=1).awaitTermination()
    assert same_rows(SI.read_air_stream_table(spark, table).collect(), air.air_clean(spark, folder).collect())[0]


def test_run_wrappers_write_under_shared_folder(spark, folder):
    out = runs.bike_poll_landing(spark, folder).collect()
    flat = bikes.bike_snapshot_flatten(spark, folder)
    assert sum(r["n_records"] for r in out) == flat.count()
    assert {r["snapshot_file"] for r in out} == {
        f"velos/snapshot_{r['timestamp']}.json" for r in flat.select("timestamp").distinct().collect()}


def test_cross_table_refresh_equals_batch(spark, folder, tmp_path):
    from urbanflux.plans import cross
    from urbanflux.streaming import cross as SC

    lake = Lake(str(tmp_path / "lake"))
    J.write_weather_silver(load(spark, folder, "weather_lines"), lake)
    weather_rows = read_layer(spark, lake.silver_weather, SILVER_WEATHER).select(*W.CLEAN_COLUMNS)
    daily = W.city_daily_weather(W.observations_by_city(weather_rows, W.weather_station_cities(
        load(spark, folder, "station_catalog"))))
    bikes_landed = load(spark, folder, "bike_snapshots").select(*SI.BIKE_LANDED.fieldNames()).randomSplit([0.5, 0.5], 1)
    air_landed = load(spark, folder, "air_snapshots").select(*SI.AIR_LANDED.fieldNames()).randomSplit([0.5, 0.5], 2)
    root = str(tmp_path)
    for b, a in zip(bikes_landed, air_landed):
        b.write.mode("append").parquet(f"{root}/landing/bikes")
        a.write.mode("append").parquet(f"{root}/landing/air")
        for q in SC.start_city_daily_refresh(spark, f"{root}/landing/bikes", f"{root}/landing/air", daily,
                                             f"{root}/bikes", f"{root}/air", f"{root}/cross", f"{root}/ckpt"):
            q.awaitTermination()
    got = SC.read_cross_table(spark, f"{root}/cross").collect()
    assert same_rows(got, cross.city_daily_defaults(spark, folder).collect())[0]
