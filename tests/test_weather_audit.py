"""The audit of landed weather files beside the cleaned layer, line widths and the times of the feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from urbanflux.functions.text import csv_tokens, csv_width
from urbanflux.functions.timeparse import parse_bike_time, parse_weather_time
from urbanflux.operators import weather as W
from urbanflux.plans import jobs as J
from urbanflux.sources import weather as SW

# Made-up lines of landed files, by file name.
FILES = {
    "good": ['"STATION","DATE","TMP"', '"1","2024-01-01T00:00:00","+0010,1"', '"1","2024-01-01T00:00:00","+0020,1"',
             '"1","2024-01-01 01:00:00",""', " ", '"","2024-01-01T02:00:00",""'],
    "wide": ['STATION,DATE', '2,2024-01-01T00:00:00', '"2","2024-01-01T01:00:00","one too many"'],
    "no_date": ["STATION,TMP", "3,+0010"],
    "bad_times": ["STATION,DATE", "4,yesterday"],
    "header_only": ["STATION,DATE"],
    "no_header": [None, '"5","2024-01-01T00:00:00"'],
}


def test_audit_counts_rows_in_the_cleaned_layer(spark):
    path = "meteo/bronze/2024/{}.csv".format
    lines = spark.createDataFrame([(path(name), n, line) for name, rows in FILES.items() for n, line in enumerate(rows) if line is not None],
                                  "file_path string, line_no bigint, line string")
    files = spark.createDataFrame([(path(name), 0 if name == "zero" else 9, None) for name in (*FILES, "zero")],
                                  "file_path string, n_bytes bigint, landed_at timestamp")
    cleaned = W.weather_clean_with_source(SW.weather_csv_scan(lines))
    got = {r.file_path: (r.status, r.n_rows) for r in J.ingest_audit(files, lines, cleaned).collect()}
    empty, failed = ("empty", 0), ("failed", 0)
    assert got == {path("good"): ("cleaned", 2), path("wide"): failed, path("zero"): failed,
                   **{path(name): empty for name in ("no_date", "bad_times", "header_only", "no_header")}}
    assert got == {r.file_path: (r.status, r.n_rows) for r in J.ingest_audit(files, lines).collect()}


def test_width_is_the_number_of_fields(spark):
    texts = ['"a","b"', '"a","","b,c"', '""', '"",""', '","', '",",","', '"a""b","c"', '"a",b,"c"', 'a,b,', ",", "", '"a","b"x', '"a","b', '"a"b","c"',
             '"é","€"', '"a","b"\r', '"a\nb","c"\n', '"a","b",', '"a", "b"', '"""a""","b"']
    rows = spark.createDataFrame([(t,) for t in texts], "line string").select(
        "line", csv_width(F.col("line")).alias("width"), F.size(csv_tokens(F.col("line"))).alias("n")).collect()
    assert [r.line for r in rows if r.width != r.n] == [] and [r.width for r in rows[:4]] == [2, 3, 1, 2]


def test_times_of_weather_and_bikes(spark):
    noon = dt.datetime(2024, 2, 29, 12, 5, 9)
    weather = {"2024-02-29T12:05:09": noon, "2024-02-29 12:05:09": noon, "2023-02-29T12:05:09": None, "2024-02-29T24:00:00": None,
               "2024-02-29T12:05:60": None, "2024-02-29T12:05": None, "2024-02-29T12:05:09Z": None, " 2024-02-29T12:05:09": None, "": None}
    bikes = {"2024-02-29T12-05-09Z": noon, "2024-02-29T12:05:09Z": noon, "2024-02-29T12-05:09Z": None, "2024-02-30T12-05-09Z": None,
             "2024-02-29T12-61-09Z": None, "2024-02-29T12:05:09": None}
    for parse, texts in ((parse_weather_time, weather), (parse_bike_time, bikes)):
        got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse(F.col("t")).cast("string").alias("time")).collect()
        assert {r.t: r.time for r in got} == {t: time and str(time) for t, time in texts.items()}
