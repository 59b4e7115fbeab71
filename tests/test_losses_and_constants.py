"""Constant columns, parsing edges, stale partitions, failed feeds and the records that cleaning drops."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from urbanflux.functions.numeric import safe_corr
from urbanflux.functions.text import csv_tokens
from urbanflux.functions.timeparse import parse_iso_utc
from urbanflux.operators import air as A
from urbanflux.operators import cross as X
from urbanflux.operators import weather as W
from urbanflux.plans import air, bikes, cross, jobs as J, runs, weather
from urbanflux.plans.layers import SILVER_AIR, Lake
from urbanflux.sinks.files import read_layer
from urbanflux.sources.tables import LANDED_SCHEMAS, LANDED_TABLES, load
from urbanflux.streaming import ingest as SI
from urbanflux.streaming.merge import merge_keep_first


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture()
def lake(tmp_path):
    return Lake(str(tmp_path / f"lake-{uuid.uuid4().hex[:6]}"))


def test_constant_columns_have_no_correlation_slope_or_score(spark):
    # The same temperature on many days, over many partitions, whose partial sums needn't agree.
    days = spark.range(0, 110, 1, 10).select(
        F.lit("lyon").alias("city"), F.lit(15.1).alias("avg_temperature"), (F.col("id") * 0.37).alias("avg_usage_pressure"))
    assert days.agg(safe_corr(F.col("avg_temperature"), F.col("avg_usage_pressure"))).first()[0] is None
    fit = X.usage_temperature_fit(days).first()
    assert (fit.slope, fit.intercept, fit.n_points) == (None, None, 110)
    index = spark.range(0, 3000, 1, 10).select(
        F.lit("Lyon").alias("city_label"), F.lit(dt.date(2026, 6, 1)).alias("date"), F.lit(12.3).alias("avg_pm25"),
        *[F.col("id").cast("double").alias(f"avg_{p}") for p in ("pm10", "no2", "o3", "co")])
    assert A.air_zscores(index).where("z_pm25 <> 0 or z_pm25 is null").isEmpty()


def test_parsing_edges(spark):
    row = spark.createDataFrame([(",a,\"b,c\",", "2026-06-01T10:00:00.123456789012Z")], "line string, t string").select(
        csv_tokens(F.col("line")), parse_iso_utc(F.col("t")).cast("string")).first()
    assert row[0] == ["", "a", '"b,c"', ""] and row[1] == "2026-06-01 10:00:00"


def test_temperature_gaps_round_ties_to_even(spark):
    # Daily means of 10.1 and 10.2 lie exactly 0.05 from their month's mean.
    rows = [("lyon", dt.datetime(2026, 6, d, 12), t, None, None, None) for d, t in ((1, 10.1), (2, 10.2))]
    obs = spark.createDataFrame(rows, "city string, timestamp timestamp, temperature double, wind_speed double, pressure double, visibility int")
    assert [abs(r.temp_anomaly) for r in W.city_daily_weather(obs).collect()] == [0.0, 0.0]


def test_full_run_removes_partitions_that_late_documents_empty(spark, lake):
    reading = lambda place: [((1, "x", place, (None, None)), [(9, ("pm25", "µg/m³"), 5.0, "2026-06-02T00:00:00Z")])]
    later = ("pollution/date=2026-06-02/snapshots_100000.json", dt.datetime(2026, 6, 2), reading("Paris"))
    earlier = ("pollution/date=2026-06-01/snapshots_100000.json", dt.datetime(2026, 6, 3), reading("Lyon"))
    documents = lambda *rows: spark.createDataFrame(list(rows), LANDED_SCHEMAS["air_snapshots"])
    J.air_bronze_to_silver(spark, documents(later), lake)
    J.air_bronze_to_silver(spark, documents(later, earlier), lake)
    assert [r.city for r in read_layer(spark, lake.silver_air, SILVER_AIR).collect()] == ["lyon"]
    table = lake.path("stream")
    for document in (later, earlier):
        merge_keep_first(spark, SI.clean_air_batch(documents(document)), table, SI.AIR_STREAM_TABLE,
                         ["sensor_id", "pollutant", "timestamp"], SI.AIR_ORDER, ["date", "city"], ["date"])
    assert [r.city for r in SI.read_air_stream_table(spark, table).collect()] == ["lyon"]


def test_merge_stops_at_an_unreadable_file(spark, lake):
    rows = spark.createDataFrame([("k", 1, "a")], "k string, o int, p string")
    merge = lambda: merge_keep_first(spark, rows, lake.path("t"), rows.schema, ["k"], ["o"], ["p"], ["p"])
    merge()
    folder = Path(lake.path("t")) / "p=a"
    # A made-up file that is not Parquet, standing for a truncated upload.
    (folder / "part-bad.parquet").write_bytes(b"not a parquet file")
    before = sorted(folder.iterdir())
    with pytest.raises(Exception):
        merge()
    assert sorted(folder.iterdir()) == before


def test_gold_jobs_take_empty_layers(spark, lake):
    tables = {name: spark.createDataFrame([], LANDED_SCHEMAS[name]) for name in LANDED_TABLES}
    counts = {r.table_name: r.n_rows for r in J.urban_daily_refresh(spark, tables, lake).collect()}
    assert counts["air_daily_wide"] == counts["city_daily_defaults"] == 0


def test_refresh_finishes_other_feeds_then_fails(spark, folder, lake, monkeypatch):
    def broken(*args):
        raise OSError("made-up failure")

    monkeypatch.setattr(J, "write_weather_silver", broken)
    with pytest.raises(RuntimeError, match="weather"):
        J.urban_daily_refresh(spark, {name: load(spark, folder, name) for name in LANDED_TABLES}, lake)
    assert spark.read.parquet(lake.gold("air", "air_daily_wide")).count() == air.air_daily_wide(spark, folder).count()


def test_jobs_return_what_the_queries_compute(spark, folder):
    assert same_rows(runs.air_silver_to_gold(spark, folder).collect(), air.air_daily_wide(spark, folder).collect())[0]
    assert same_rows(runs.cross_merge_job(spark, folder).collect(), cross.city_daily_defaults(spark, folder).collect())[0]
    counts = {r.table_name: r.n_rows for r in runs.gold_sink(spark, folder).collect()}
    assert {r.table_name: r.n_rows for r in runs.bike_silver_to_gold(spark, folder).collect()}.items() <= counts.items()
    assert counts["station_ranking"] == bikes.station_ranking(spark, folder).count()
    layers = {r.layer: r.n for r in runs.silver_partitioned_sink(spark, folder).groupBy("layer").agg(F.sum("n_rows").alias("n")).collect()}
    assert layers == {"weather": weather.weather_clean(spark, folder).count(), "bikes": bikes.bike_clean(spark, folder).count(),
                      "air": air.air_clean(spark, folder).count()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_rejected_and_cleaned_records_add_up(spark, data_root, name):
    folder = str(data_root / name)
    rejected = runs.rejected_records(spark, folder)
    counts = {r.feed: r["count"] for r in rejected.groupBy("feed").count().collect()}
    read = {"weather": weather.weather_csv_scan, "bikes": bikes.bike_snapshot_scan, "air": air.air_flatten}
    kept = {"weather": weather.weather_clean, "bikes": bikes.bike_clean, "air": air.air_clean}
    for feed in read:
        assert counts.get(feed, 0) == read[feed](spark, folder).count() - kept[feed](spark, folder).count()
    assert rejected.groupBy("feed", "file_path", "record").count().where("count > 1").isEmpty() or name == "odd"


def test_units_convert_to_micrograms(spark):
    rows = [("no2", 10.0, "ppb"), ("no2", 0.01, " PPM "), ("co", 1.0, "ppm"), ("o3", 12.3, "ppb"), ("o3", 0.0123, "ppm"),
            ("pm25", 7.5, "\u03bcg/m3"), ("pm10", 7.5, "ug/m\u00b3"), ("pm25", 1.0, "ppb"), ("no2", 1.0, None), ("no2", 1.0, "mg/m3")]
    table = spark.createDataFrame(rows, "pollutant string, value double, unit string")
    got = [r[0] for r in table.coalesce(1).select(A.value_in_ugm3(F.col("pollutant"), F.col("value"), F.col("unit"))).collect()]
    assert got[:3] == [19.125, 19.125, 1164.2] and got[3] == got[4] == pytest.approx(24.54711)
    assert got[5:] == [7.5, 7.5, None, None, None]


def test_harmonised_readings_are_written_with_their_means(spark, folder):
    got = runs.air_unit_harmonisation(spark, folder)
    assert got.where("value_ugm3 is null or value_ugm3 < 0 or value_ugm3 > 1000").isEmpty()
    assert got.groupBy("sensor_id", "pollutant", "timestamp").count().where("count > 1").isEmpty()


def test_episode_periods(spark):
    day = lambda d: dt.date(2026, 6, d)
    rows = [("lyon", day(d), flag, 20.0 + d) for d, flag in ((1, True), (2, True), (3, False), (4, True), (6, True), (7, False))]
    merged = spark.createDataFrame(rows, "city string, date date, pollution_episode_flag boolean, avg_temperature double")
    merged = merged.withColumns({"avg_pm25": F.col("avg_temperature"), **{c: F.lit(None).cast("double") for c in (
        "avg_pm10", "avg_no2", "avg_o3", "avg_co", "avg_wind_speed", "avg_usage_pressure")}})
    got = [(r.start_date.day, r.end_date.day, r.n_days, r.avg_temperature, r.usual_temperature, r.usual_wind_speed)
           for r in X.pollution_episode_periods(merged).orderBy("start_date").collect()]
    assert got == [(1, 2, 2, 21.5, 25.0, None), (4, 4, 1, 24.0, 25.0, None), (6, 6, 1, 26.0, 25.0, None)]
