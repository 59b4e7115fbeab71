"""Hand-built rows for the boundaries, null rules and formats of each operator."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from urbanflux.functions.dedup import keep_first
from urbanflux.functions.geo import haversine_km, with_nearest_city
from urbanflux.operators import air as A
from urbanflux.operators import bikes as B
from urbanflux.operators import cross as X
from urbanflux.operators import weather as W
from urbanflux.sources import weather as SW
from urbanflux.sources.air import air_flatten


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_weather_decode_packed_groups(spark):
    data = [
        (1, "+0234,1", "270,1,N,0046,1", "10132,1", "01,0025,9,1", "010000,1,9,9"),
        (2, "-0050,1", "999,9,C,0000,1", "99999,9", "01,9999,9,9", "999999,9,9,9"),
        (3, "+9999,9", "270,1", None, None, None),
        (4, "abc", " 090 ,1,N, 0010 ,1", "", "01", "12.5,1"),
        (5, "-9999,1", "999,9,C,9999,1", "+10000,1", "24,+0003,1,1", "000000,1,9,9"),
    ]
    scan = spark.createDataFrame(data, "line_no long, tmp string, wnd string, slp string, aa1 string, vis string")
    out = W.weather_decode(scan.withColumn("file_path", F.lit("f"))).orderBy("line_no")
    got = rows(out, "temperature", "wind_direction", "wind_speed", "pressure", "precipitation", "visibility")
    assert got == [
        (23.4, 270, 4.6, 1013.2, 2.5, 10000),
        (-5.0, None, 0.0, None, None, None),
        (None, None, None, None, None, None),
        (None, 90, 1.0, None, None, None),
        (-999.9, None, None, 1000.0, 0.3, 0),
    ]


def _lines(spark, files):
    data = [(path, i, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "file_path string, line_no long, line string")


def test_weather_scan_reads_fields_by_header_name(spark):
    lines = _lines(spark, {
        "meteo/bronze/2024/A.csv": ['"STATION","DATE","TMP","NAME","AA1"',
                                    '"A1","2024-01-01T00:00:00","+0010,1","X, Y","01,0005,9,1"',
                                    '   ',
                                    '"A1","2024-01-01T01:00:00"'],
        "meteo/bronze/2024/B.csv": [' date ,"station","NAME","tmp","EXTRA"',
                                    '"2024-01-01T02:00:00","B1","say ""hi""","+0020,1","e","beyond"'],
        "meteo/bronze/2024/C.csv": ['"STATION","TMP"', '"C1","+0030,1"'],
    })
    got = sorted(rows(SW.weather_csv_scan(lines), "station_file", "line_no", "station", "date", "tmp", "aa1", "year"))
    assert got == [
        ("A", 1, "A1", "2024-01-01T00:00:00", "+0010,1", "01,0005,9,1", 2024),
        ("A", 3, "A1", "2024-01-01T01:00:00", None, None, 2024),
        ("B", 1, "B1", "2024-01-01T02:00:00", "+0020,1", None, 2024),
    ]


def test_weather_clean_keeps_first_line_per_file_and_drops_bad_times(spark):
    header = '"STATION","DATE","TMP"'
    lines = _lines(spark, {
        "meteo/bronze/2024/A.csv": [header, '"A","2024-01-01T00:00:00","+0010,1"',
                                    '"A","2024-01-01 00:00:00","+0020,1"', '"A","2024-13-01T00:00:00","+0030,1"',
                                    '"","2024-01-01T03:00:00","+0040,1"', '"A","2024-01-01","+0050,1"'],
        "meteo/bronze/2025/A.csv": [header, '"A","2024-01-01T00:00:00","+0060,1"'],
    })
    got = sorted(rows(W.weather_clean(SW.weather_csv_scan(lines)), "year", "station_id", "timestamp", "temperature"))
    assert got == [(2024, "A", dt.datetime(2024, 1, 1), 1.0), (2025, "A", dt.datetime(2024, 1, 1), 6.0)]


def test_station_keys_and_manifest(spark):
    from urbanflux.sources.weather import ingest_manifest, station_catalog_filter
    catalog = spark.createDataFrame(
        [("71490", "99999", " FR"), ("71490", "99999", " FR"), ("1234567", "1", "FR "), ("7", "7", "fr"),
         ("8", "8", None)], "usaf string, wban string, ctry string")
    assert sorted(rows(station_catalog_filter(catalog))) == [("071490-99999",), ("1234567-00001",)]
    two = spark.createDataFrame([("1", "2", "FR"), ("3", "4", "FR")], "usaf string, wban string, ctry string")
    landed = spark.createDataFrame([("meteo/bronze/2026/00000100002.csv",)], "file_path string")
    assert ingest_manifest(two, landed, 2026).count() == 11


def test_nearest_city_radius_ties_and_nulls(spark):
    pts = spark.createDataFrame(
        [(1, 48.8566 + 0.26, 2.3522), (2, 48.8566 + 0.27, 2.3522), (3, None, 2.0), (4, 95.0, 2.0),
         (5, 45.7640, 4.8357), (6, 0.0, 0.0)], "id int, lat double, lon double")
    got = dict(rows(with_nearest_city(pts, "lat", "lon"), "id", "city"))
    assert got == {1: "paris", 2: "unknown", 3: "unknown", 4: "unknown", 5: "lyon", 6: "unknown"}


def _doc(spark, file_path, locations):
    from urbanflux.streaming.ingest import AIR_LANDED
    return spark.createDataFrame([(file_path, dt.datetime(2024, 1, 5), locations)], AIR_LANDED)


def _loc(loc_id, locality, lat, lon, sensors):
    coords = None if lat is None else (lat, lon)
    return ((loc_id, "n", locality, coords), sensors)


def test_air_cleaning_rules(spark):
    sensors = [
        (1, ("PM2.5", "ug"), 10.0, "2024-01-01T00:30:00+02:00"),
        (2, ("NO2", "ug"), 0.0, None),
        (3, ("co2", "ppm"), 1000.0, "n/a"),
        (4, ("pm1", "ug"), 5.0, "2024-01-05T10:00:00Z"),
        (5, ("so2", "ug"), 5.0, "2024-01-05T10:00:00Z"),
        (6, ("pm10", "ug"), -0.1, "2024-01-05T10:00:00Z"),
        (7, ("o3", "ug"), 1000.1, "2024-01-05T10:00:00Z"),
        (8, ("pm25", "ug"), None, "2024-01-05T10:00:00Z"),
        (9, ("no3", "ug"), 3.0, "2024-01-05 10:00"),
        (11, ("pm10", "ug"), 4.0, "2024-01-04T10:00.5Z"),
        (12, ("pm10", "ug"), 6.0, "2024-01-04T10:00:59.999+01:00"),
    ]
    docs = _doc(spark, "pollution/date=2024-01-05/snapshots_101500.json", [
        _loc(1, "Grand Lyon", None, None, sensors),
        _loc(2, "Tours", None, None, [(10, ("pm25", "ug"), 1.0, None)]),
    ])
    got = sorted(rows(A.air_clean(docs), "sensor_id", "pollutant", "timestamp", "value", "city"))
    assert got == [
        ("1", "pm25", dt.datetime(2023, 12, 31, 22, 30), 10.0, "lyon"),
        ("11", "pm10", dt.datetime(2024, 1, 5), 4.0, "lyon"),
        ("12", "pm10", dt.datetime(2024, 1, 4, 9, 0, 59), 6.0, "lyon"),
        ("2", "no2", dt.datetime(2024, 1, 5), 0.0, "lyon"),
        ("3", "co", dt.datetime(2024, 1, 5), 1000.0, "lyon"),
        ("9", "o3", dt.datetime(2024, 1, 5, 10, 0), 3.0, "lyon"),
    ]
    exact = rows(A.air_pollutant_exact_match(air_flatten(docs)).filter("loc_pos = 0"), "sensor_pos", "pollutant")
    assert sorted(exact) == [(0, "pm25"), (1, "no2"), (5, "pm10"), (6, "o3"), (7, "pm25"), (9, "pm10"), (10, "pm10")]


def test_air_repeats_across_documents_are_kept_once(spark):
    reading = [(1, ("pm25", "ug"), 20.0, "2024-01-05T10:00:00Z")]
    docs = _doc(spark, "pollution/date=2024-01-05/snapshots_110000.json", [_loc(1, "Paris", 48.85, 2.35, reading)]) \
        .unionByName(_doc(spark, "pollution/date=2024-01-05/snapshots_100000.json",
                          [_loc(1, "Paris", 48.86, 2.35, reading), _loc(2, "Paris", 48.87, 2.35, reading)]))
    clean = rows(A.air_clean(docs), "sensor_id", "latitude")
    assert clean == [("1", 48.86)]
    per_doc = A.air_clean_per_document(docs)
    assert per_doc.count() == 2


def test_exceedance_and_index(spark):
    stats = spark.createDataFrame(
        [("paris", dt.date(2024, 1, 1), "pm25", 15.0), ("paris", dt.date(2024, 1, 2), "pm25", 15.01),
         ("paris", dt.date(2024, 1, 2), "o3", 500.0)], "city string, date date, pollutant string, avg_value double")
    got = sorted(rows(A.air_exceedance(stats), "date", "pollutant", "threshold_exceeded"))
    assert got == [(dt.date(2024, 1, 1), "pm25", False), (dt.date(2024, 1, 2), "o3", False),
                   (dt.date(2024, 1, 2), "pm25", True)]
    wide = spark.createDataFrame([(" Paris ", dt.date(2024, 1, 1), 30.0, 45.0, None, 50.0, 400.0, True)],
                                 "city string, date date, avg_pm25 double, avg_pm10 double, avg_no2 double, "
                                 "avg_o3 double, avg_co double, pollution_episode_flag boolean")
    idx = A.air_quality_index(wide)
    assert rows(idx, "city", "city_label", "pm25_ratio", "pm10_ratio", "no2_ratio", "o3_ratio", "co_ratio",
                "aqi_score") == [("paris", "Paris", 200.0, 100.0, None, 50.0, 10.0, 200.0)]
    tie = wide.withColumn("avg_pm25", F.lit(13.2225))
    assert rows(A.air_quality_index(tie), "pm25_ratio") == [(88.2,)]


def test_map_point_sizes(spark):
    idx = spark.createDataFrame([("paris", "Paris", dt.date(2024, 1, 1), 0.0, 450.0, None, 100.0)],
                                "city string, city_label string, date date, avg_pm25 double, avg_pm10 double, "
                                "avg_no2 double, avg_o3 double")
    got = dict(rows(A.air_map_points(idx), "label", "size"))
    assert got == {"PM2.5": 8.0, "PM10": 80.0, "NO2": None, "O3": 48.0}


def test_zscores_constant_and_single(spark):
    idx = spark.createDataFrame(
        [("A", dt.date(2024, 1, d), 5.0, float(d), None, None, None) for d in (1, 2)] +
        [("A", dt.date(2024, 1, 3), 5.0, 3.0, 7.0, None, None)],
        "city_label string, date date, avg_pm25 double, avg_pm10 double, avg_no2 double, avg_o3 double, avg_co double")
    z = rows(A.air_zscores(idx).orderBy("date"), "z_pm25", "z_pm10", "z_no2")
    assert [r[0] for r in z] == [0.0, 0.0, 0.0]
    assert z[2][2] is None and z[1][1] == pytest.approx(0.0, abs=1e-6)


def test_fill_ratio_is_exact_half_even(spark):
    clean = spark.createDataFrame([(1, 16), (249, 2500), (203, 400), (1, 10), (9, 10)],
                                  "bikes_available int, total_docks int")
    got = [r[0] for r in B.with_fill(clean).select("fill_ratio").collect()]
    assert got == [0.062, 0.1, 0.508, 0.1, 0.9]


def test_bike_clean_rules(spark):
    recs = spark.createDataFrame([
        ("s1", 0, "a", "2024-01-01T10-05-07Z", 45.0, 4.0, None, 5),
        ("s1", 1, "b", "2024-01-01T10-05-07Z", 45.0, 4.0, None, None),
        ("s1", 2, "c", "2024-01-01T10-05-07Z", 45.0, 4.0, 0, 0),
        ("s1", 3, "d", "2024-01-01T10-05-07Z", None, 4.0, 3, 3),
        ("s2", 0, "a", "2024-01-01T10:05:07Z", 0.0, 0.0, 2, 2),
        ("s0", 5, "a", "2024-01-01T10-05-07Z", 45.0, 4.0, 9, 9),
        ("s0", 0, "e", "bad", 45.0, 4.0, 1, 1),
        ("s0", 1, "f", "bad", 45.0, 4.0, 2, 2),
        ("s0", 2, "g", "2024-01-01T10:05-07Z", 45.0, 4.0, 1, 3),
    ], "snapshot_id string, pos int, station_id string, timestamp string, latitude double, longitude double, "
       "bikes_available int, free_slots int").withColumn("station_name", F.lit("n")) \
        .withColumn("reseau", F.lit("r")).withColumn("ville", F.lit("v"))
    got = sorted(rows(B.bike_clean(recs), "station_id", "timestamp", "bikes_available", "free_slots", "total_docks"),
                 key=str)
    assert got == [
        ("a", dt.datetime(2024, 1, 1, 10, 5, 7), 9, 9, 18),
        ("e", None, 1, 1, 2),
        ("f", None, 2, 2, 4),
        ("g", None, 1, 3, 4),
    ]


def test_weather_aggregates_edges(spark):
    ts = [dt.datetime(2023, 3, 1, h) for h in range(10)]
    obs = spark.createDataFrame([(t, 10.0) for t in ts] + [(dt.datetime(2023, 3, 2), 40.0)],
                                "timestamp timestamp, temperature double")
    assert rows(W.temperature_anomalies(obs), "year", "month", "n_anomalies") == [(2023, 3, 1)]
    seasons = spark.createDataFrame([(dt.datetime(2023, 1, 5), 1.0), (dt.datetime(2023, 12, 5), 3.0)],
                                    "timestamp timestamp, temperature double")
    assert rows(W.seasonal_temperature(seasons), "year", "season", "n_readings") == [(2023, "Hiver", 2)]
    days = spark.createDataFrame([
        (dt.datetime(2023, 7, 1, 1), 0.0, 20.0, 20.0, 1000), (dt.datetime(2023, 7, 1, 2), 35.0, None, None, None),
        (dt.datetime(2023, 7, 2, 1), -1.0, None, None, None)],
        "timestamp timestamp, temperature double, wind_speed double, precipitation double, visibility int")
    got = rows(W.extreme_days(days), "date", "frost", "total_precip", "heavy_rain")
    assert got == [(dt.date(2023, 7, 2), True, 0.0, False)]


def test_correlation_null_rules(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, 1.0), (3.0, 5.0, 2.0)], "a double, b double, c double")
    m = {r["variable"]: r for r in W.correlation_matrix(df, ["a", "b", "c"], listwise=False).collect()}
    assert m["a"]["a"] == pytest.approx(1.0) and m["a"]["b"] is None and m["a"]["c"] == pytest.approx(1.0)
    lw = {r["variable"]: r for r in W.correlation_matrix(df, ["a", "c"], listwise=True).collect()}
    assert lw["a"]["c"] == pytest.approx(1.0) and lw["c"]["a"] == lw["a"]["c"]


def test_usage_fit_line(spark):
    daily = spark.createDataFrame([("paris", 10.0, 0.4), ("paris", 20.0, 0.6), ("lyon", 10.0, 0.5)],
                                  "city string, avg_temperature double, avg_usage_pressure double")
    got = {r["city"]: r for r in X.usage_temperature_fit(daily).collect()}
    assert got["paris"]["slope"] == pytest.approx(0.02) and got["paris"]["intercept"] == pytest.approx(0.2)
    assert got["lyon"]["slope"] is None and got["lyon"]["n_points"] == 1


def test_keep_first_hot_key_and_null_keys(spark):
    n = 20000
    df = spark.range(n).select(F.lit("hot").alias("k"), (F.lit(n) - F.col("id")).alias("o"),
                               F.col("id").cast("string").alias("v"))
    extra = spark.createDataFrame([(None, 5, "x"), (None, 3, "y")], "k string, o long, v string")
    got = sorted(rows(keep_first(df.unionByName(extra), ["k"], ["o"]), "k", "o", "v"), key=str)
    assert got == [("hot", 1, str(n - 1)), (None, 3, "y")]


def test_plans_have_no_python_udfs(spark, data_root):
    from urbanflux.plans import air, bikes, cross, weather
    folder = str(data_root / "sf0.001")
    for fn in (weather.city_daily_weather, bikes.city_daily_bikes, air.air_quality_index, cross.city_daily_defaults):
        plan = fn(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_station_hour_coverage(spark):
    obs = spark.createDataFrame(
        [("A", dt.datetime(2024, 3, 1, 10, 0)), ("A", dt.datetime(2024, 3, 1, 10, 50)), ("A", dt.datetime(2024, 3, 1, 11, 0)),
         ("A", dt.datetime(2023, 3, 1, 11, 0))], "station_id string, timestamp timestamp")
    got = sorted(rows(W.station_hour_coverage(obs), "year", "n_hours", "expected_hours", "n_observations"))
    assert got == [(2023, 1, 8760, 1), (2024, 2, 8784, 3)]


def test_haversine_distances(spark):
    pts = spark.createDataFrame([(48.8566 + 0.26, 2.3522), (48.8566 + 0.27, 2.3522)], "lat double, lon double")
    got = [r[0] for r in pts.select(haversine_km(F.col("lat"), F.col("lon"), 48.8566, 2.3522)).collect()]
    assert got == [pytest.approx(28.91, abs=0.01), pytest.approx(30.02, abs=0.01)]
