"""Layers of many small partitions, and weather groups taken apart once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from urbanflux.operators import weather as W
from urbanflux.sinks.files import read_layer, write_partitions, write_small_partitions
from urbanflux.sources import weather as SW

# Made-up partition values: characters that folder names escape, none, and an empty text.
ROWS = [("a/b=c%2F:[x]", dt.date(2026, 6, 1), 1, dt.datetime(2026, 6, 1, 10), 0.5), ("é ü", dt.date(2026, 6, 1), 2, None, None),
        (None, dt.date(2026, 6, 2), 3, None, 1.5), ("", None, 4, None, 2.5), ("é ü", dt.date(2026, 6, 1), 5, None, 3.5)]
COLUMNS = "name string, date date, n int, time timestamp, value double"


def folders(path):
    return sorted(str(p.parent.relative_to(path)) for p in path.rglob("*.parquet"))


def test_small_partitions_have_the_usual_layout(spark, tmp_path):
    rows = spark.createDataFrame(ROWS, COLUMNS)
    write_partitions(rows, str(tmp_path / "usual"), ["date", "name"], whole_layer=True)
    for path in (str(tmp_path / "small"), f"file:{tmp_path}/small"):  # the second run replaces the first
        write_small_partitions(rows, path, ["date", "name"], ["n"])
    assert folders(tmp_path / "small") == folders(tmp_path / "usual")
    got, want = (read_layer(spark, str(tmp_path / name), rows.schema).select(*rows.columns) for name in ("small", "usual"))
    assert same_rows(got.collect(), want.collect())[0] and got.count() == len(ROWS)
    assert sorted(p.name for p in tmp_path.iterdir()) == ["small", "usual"]


def test_a_stopped_write_leaves_the_layer_as_it_was(spark, tmp_path):
    rows, path = spark.createDataFrame(ROWS, COLUMNS), str(tmp_path / "small")
    write_small_partitions(rows, path, ["date", "name"])
    with pytest.raises(Exception, match="made-up failure"):
        write_small_partitions(rows.withColumn("n", F.raise_error(F.lit("made-up failure")).cast("int")), path, ["date", "name"])
    assert read_layer(spark, path, rows.schema).count() == len(ROWS)
    write_small_partitions(rows.limit(0), path, ["date", "name"])
    assert read_layer(spark, path, rows.schema).count() == 0


def test_long_partitions_are_one_file(spark, tmp_path):
    rows = spark.range(50_000).select((F.col("id") % 2).alias("part"), "id")
    write_small_partitions(rows, str(tmp_path / "long"), ["part"], ["id"])
    assert folders(tmp_path / "long") == ["part=0", "part=1"]
    assert spark.read.parquet(str(tmp_path / "long")).agg(F.count_distinct("id")).first()[0] == 50_000


def test_packed_weather_groups_are_split_once_per_integer(spark, tmp_path):
    lines = spark.createDataFrame([("meteo/bronze/2026/a.csv", 0, '"STATION","DATE","TMP","WND"'),
                                   ("meteo/bronze/2026/a.csv", 1, '"A","2026-06-01T00:00:00","+0105,1","090,1,N,0031,1"')],
                                  "file_path string, line_no long, line string")
    measures = W.weather_decode(SW.weather_csv_scan(lines))
    row = measures.first()
    assert (row.temperature, row.wind_direction, row.wind_speed, row.pressure) == (10.5, 90, 3.1, None)
    plan = measures._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 2 * len(W.PACKED)  # once to test the text, once to read it
