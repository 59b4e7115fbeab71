"""Queries that combine stations, sensors and weather, against brute force over the small tables."""

from __future__ import annotations

import datetime
import math
import random
import statistics
from bisect import bisect_right
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import same_rows
from urbanflux.functions.geo import with_nearest_city
from urbanflux.operators import air_sensors, cross, stations
from urbanflux.operators import bikes as B
from urbanflux.plans import air as air_plans
from urbanflux.plans import bikes as bike_plans
from urbanflux.plans import stations as plans
from urbanflux.plans import weather as weather_plans

EMPTY, FULL = 100, 900


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return str(data_root / request.param)


def haversine(lat1, lon1, lat2, lon2):
    a = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
         + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def test_rebalancing_sources(spark, folder):
    clean = B.with_fill(B.bike_clean_with_source(bike_plans.records(spark, folder), ("counts_known",))).collect()
    rows = [r for r in clean if r.counts_known and r.station_id is not None and r.timestamp is not None]
    full = defaultdict(list)
    for r in rows:
        if r.fill_milli > FULL:
            full[r.timestamp, r.reseau].append(r)
    want = []
    for r in rows:
        if r.fill_milli < EMPTY:
            best = min(((haversine(r.latitude, r.longitude, s.latitude, s.longitude), s.station_id, s.bikes_available)
                        for s in full[r.timestamp, r.reseau]), default=(None,) * 3)
            want.append((r.station_id, r.timestamp, r.reseau, best[1], best[0], best[2]))
    assert same_rows(plans.bike_rebalancing_sources(spark, folder).collect(), want) == (True, "") and want


def test_equal_distances_go_to_the_smallest_station(spark):
    time = datetime.datetime(2026, 6, 1)
    row = lambda i, lat, fill, known=True: (i, time, lat, 4.0, 3, fill, "net", known)
    rows = [row("e", 45.0, 99), row("b", 45.1, 901), row("a", 45.1, 950), row("c", 45.0, 999, False), row("d", 45.0, 900), row("f", 45.0, 100)]
    table = spark.createDataFrame(rows, "station_id string, timestamp timestamp, latitude double, longitude double, "
                                        "bikes_available int, fill_milli long, reseau string, counts_known boolean")
    assert [(r.station_id, r.source_id) for r in stations.bike_rebalancing_sources(table).collect()] == [("e", "a")]


def test_weather_asof(spark, folder):
    seen = defaultdict(list)
    for o in weather_plans.by_city_table(spark, folder).collect():
        seen[o.city].append(((o.timestamp, [-ord(c) for c in o.station_id], -o.year), o))
    for own in seen.values():
        own.sort(key=lambda pair: pair[0])
    times = {city: [o.timestamp for _, o in own] for city, own in seen.items()}
    want = []
    for r in with_nearest_city(bike_plans.filled(spark, folder), "latitude", "longitude").collect():
        if r.station_id is not None and r.timestamp is not None and r.city != "unknown":
            k = bisect_right(times.get(r.city, []), r.timestamp)
            o = seen[r.city][k - 1][1] if k else None
            want.append((r.station_id, r.timestamp, r.city, r.fill_ratio, *(
                (o.station_id, o.timestamp, o.temperature, o.wind_speed, o.precipitation, o.visibility) if o else (None,) * 6)))
    assert same_rows(plans.bike_weather_asof(spark, folder).collect(), want) == (True, "") and want


def test_an_observation_counts_from_its_own_second(spark):
    at = lambda h, m=0, s=0, day=1: datetime.datetime(2026, 6, day, h, m, s)
    lyon = (45.76, 4.84)
    bikes = spark.createDataFrame([(f"b{k}", t, *lyon, 0.5) for k, t in enumerate(
        [at(9), at(10, 0, 0), at(10, 59, 59), at(11), at(11, 0, 1), at(5, day=3)])],
        "station_id string, timestamp timestamp, latitude double, longitude double, fill_ratio double")
    seen = spark.createDataFrame([("lyon", s, t, y, temp, None, None, None) for s, t, y, temp in [
        ("s2", at(10), 2026, 1.0), ("s1", at(10), 2026, None), ("s1", at(10), 2025, 3.0), ("s3", at(11, 0, 1), 2026, 4.0)]],
        "city string, station_id string, timestamp timestamp, year int, temperature double, wind_speed double, precipitation double, visibility int")
    found = stations.bike_weather_asof(bikes, seen).orderBy("station_id").collect()
    assert [(r.weather_station_id, r.temperature) for r in found] == [
        (None, None), ("s1", 3.0), ("s1", 3.0), ("s1", 3.0), ("s3", 4.0), ("s3", 4.0)]


def test_forecast_keeps_its_error_and_never_sees_the_test_week(spark, data_root):
    folder = str(data_root / "sf0.01")
    filled = bike_plans.filled(spark, folder).select("station_id", "timestamp", "latitude", "longitude", "fill_ratio").cache()
    daily = weather_plans.city_daily_weather(spark, folder).cache()
    rows = stations.bike_fill_forecast(filled, daily).collect()
    last = max(r.timestamp.date() for r in rows)
    first = last - datetime.timedelta(days=6)
    past = defaultdict(list)
    known = [r for r in filled.collect() if r.station_id is not None and r.timestamp is not None]
    for r in known:
        if r.timestamp.date() < first:
            past[r.station_id].append(r.fill_ratio)
    overall = statistics.fmean(x for own in past.values() for x in own)
    means = {station: statistics.fmean(own) for station, own in past.items()}
    assert len(rows) == sum(r.timestamp.date() >= first for r in known)
    assert all(0 <= r.predicted_fill <= 1 for r in rows)
    error = statistics.fmean(abs(r.fill_ratio - r.predicted_fill) for r in rows)
    assert error < statistics.fmean(abs(r.fill_ratio - means.get(r.station_id, overall)) for r in rows)
    changed = filled.withColumn("fill_ratio", F.when(F.to_date("timestamp") >= F.lit(first), 1 - F.col("fill_ratio")).otherwise(F.col("fill_ratio")))
    again = {(r.station_id, r.timestamp): r.predicted_fill for r in stations.bike_fill_forecast(changed, daily).collect()}
    assert all(math.isclose(again[r.station_id, r.timestamp], r.predicted_fill, abs_tol=1e-9) for r in rows)
    assert stations.bike_fill_forecast(filled.limit(0), daily.limit(0)).isEmpty()


def test_forecast_learns_the_daily_cycle_of_well_known_stations(spark, data_root):
    folder = str(data_root / "sf0.1")
    filled = bike_plans.filled(spark, folder).where("station_id is not null and timestamp is not null").cache()
    first = filled.agg(F.date_sub(F.max(F.to_date("timestamp")), 6)).first()[0]
    means = filled.where(F.to_date("timestamp") < F.lit(first)).groupBy("station_id").agg(F.avg("fill_ratio").alias("mean"))
    rows = plans.bike_fill_forecast(spark, folder).join(means, "station_id")
    ours, plain = rows.agg(F.avg(F.abs(F.col("fill_ratio") - F.col("predicted_fill"))), F.avg(F.abs(F.col("fill_ratio") - F.col("mean")))).first()
    assert ours < 0.9 * plain


def test_fill_forecast_cleans_its_input_once(spark, data_root):
    files = plans.bike_fill_forecast(spark, str(data_root / "sf0.001")).inputFiles()
    assert files and not [file for file in files if "bike_snapshots" in file or "weather_lines" in file]


def test_sensor_drift(spark):
    days = [datetime.date(2026, 6, 1) + datetime.timedelta(days=k) for k in range(24)]
    rows = []
    for k, day in enumerate(days):
        level = {"steady": 5.0, "shifts": 6.0 + 20.0 * (k >= 14), "noisy": 5.0 + (k * 7 % 5), "other": 7.0 + k % 2}
        rows += [(s, "pm25", "lyon", day, v + d) for s, v in level.items() for d in (-0.5, 0.5) if s != "other" or k % 5]
    rows += [("alone", "no2", "lyon", day, 3.0) for day in days] + [("new", "pm25", "lyon", day, 4.0) for day in days[:9]]
    table = spark.createDataFrame(rows, "sensor_id string, pollutant string, city string, date date, value double")
    daily = defaultdict(lambda: defaultdict(list))
    for sensor, pollutant, city, day, value in rows:
        daily[pollutant, city, day][sensor].append(value)
    gaps = defaultdict(list)
    for (pollutant, city, day), own in sorted(daily.items(), key=lambda item: item[0][2]):
        means = {sensor: statistics.fmean(values) for sensor, values in own.items()}
        for sensor in means:
            if len(means) > 1:
                gaps[sensor, pollutant, city].append((day, means[sensor] - statistics.median(v for s, v in means.items() if s != sensor)))
    want = []
    for key, own in gaps.items():
        if len(own) >= 10:
            x, n = [gap for _, gap in own], len(own)
            off = lambda part: sum((v - statistics.fmean(part)) ** 2 for v in part)
            i = min(range(5, n - 4), key=lambda i: (round(off(x[:i]) + off(x[i:]), 9), i))
            a, b = statistics.fmean(x[:i]), statistics.fmean(x[i:])
            drifted = abs(a - b) > max(1e-9, 3 * math.sqrt((off(x[:i]) + off(x[i:])) / n))
            want.append((*key, n, drifted, *((own[i][0], a, b) if drifted else (None,) * 3)))
    found = air_sensors.air_sensor_drift(table).collect()
    assert same_rows(found, want) == (True, "")
    assert [(r.sensor_id, r.changed_on) for r in found if r.drifted] == [("shifts", days[14])]


def test_temperature_normals(spark, folder):
    groups = defaultdict(list)
    for r in weather_plans.clean_table(spark, folder).collect():
        if r.temperature is not None:
            groups[r.station_id, r.timestamp.month, r.timestamp.day].append((r.temperature, r.timestamp.year))
    found = plans.temperature_normals(spark, folder).collect()
    assert len(found) == len(groups)
    for r in found:
        own = groups[r.station_id, r.month, r.day]
        values = [v for v, _ in own]
        assert (r.n_readings, r.n_years) == (len(own), len({y for _, y in own})) and r.p10 <= r.p50 <= r.p90
        for share, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert p in values and sum(v < p for v in values) <= (share + 0.01) * len(own)
            assert sum(v <= p for v in values) >= (share - 0.01) * len(own)


def test_interaction_periods(spark):
    start = datetime.date(2026, 1, 1)
    rows = [(city, start + datetime.timedelta(days=k), None if k % 11 == 0 else float(k * k % 17), 5.0 if city == "b" else float(k % 7),
             float(k * 3 % 13), float(k * 5 % 19)) for city in "ab" for k in range(70) if k % 9]
    names = ("avg_wind_speed", "avg_pm25", "avg_temperature", "avg_usage_pressure")
    table = spark.createDataFrame(rows, "city string, date date, " + ", ".join(f"{n} double" for n in names))
    want = []
    for city, day, *_ in rows:
        window = [dict(zip(names, r[2:])) for r in rows if r[0] == city and 0 <= (day - r[1]).days < 30]

        def moved(a, b):
            pairs = [(r[a], r[b]) for r in window if r[a] is not None and r[b] is not None]
            constant = any(len({p[k] for p in pairs}) < 2 for k in (0, 1))
            return None if len(pairs) < 10 or constant else statistics.correlation(*zip(*pairs))

        three = [moved("avg_wind_speed", "avg_pm25"), moved("avg_temperature", "avg_usage_pressure"), moved("avg_pm25", "avg_usage_pressure")]
        want.append((city, day, *three, None if None in three else statistics.fmean(map(abs, three))))
    assert same_rows(cross.interaction_periods(table).collect(), want) == (True, "")


def test_cyclist_exposure(spark, folder):
    clean = B.bike_clean_with_source(bike_plans.records(spark, folder), ("bikes_known",))
    place = {}
    for r in sorted((r for r in clean.collect() if r.timestamp is not None), key=lambda r: r.timestamp):
        place.setdefault((r.station_id, r.timestamp.date()), (r.latitude, r.longitude))
    levels = defaultdict(lambda: defaultdict(list))
    for r in air_plans.air_clean(spark, folder).collect():
        if r.pollutant == "pm25" and None not in (r.latitude, r.longitude) and abs(r.latitude) <= 90 and abs(r.longitude) <= 180:
            levels[r.date][r.latitude, r.longitude].append(r.value)
    want = []
    for r in B.bike_station_activity(clean).collect():
        lat, lon = place[r.station_id, r.date]
        best = min(((haversine(lat, lon, *at), at, statistics.fmean(own)) for at, own in levels[r.date].items()), default=(99, None, None))
        near = best[0] <= 30 and abs(lat) <= 90 and abs(lon) <= 180
        want.append((r.station_id, r.date, r.n_taken, *((best[2], best[0], best[2] > 15) if near else (None,) * 3)))
    assert same_rows(plans.cyclist_exposure(spark, folder).collect(), want) == (True, "") and want


@settings(max_examples=300, deadline=None)
@given(st.floats(-90, 90), st.floats(-180, 180), st.floats(0, 2 * math.pi), st.floats(0, 29.9999))
def test_points_in_reach_lie_in_neighbouring_cubes(lat, lon, bearing, km):
    """The rule behind the cubes, near poles and the date line too."""
    phi, lam, d = math.radians(lat), math.radians(lon), km / 6371
    phi2 = math.asin(max(-1, min(1, math.sin(phi) * math.cos(d) + math.cos(phi) * math.sin(d) * math.cos(bearing))))
    lam2 = lam + math.atan2(math.sin(bearing) * math.sin(d) * math.cos(phi), math.cos(d) - math.sin(phi) * math.sin(phi2))
    cube = lambda p, m: [math.floor(x * 6371 / 30.03) for x in (math.cos(p) * math.cos(m), math.cos(p) * math.sin(m), math.sin(p))]
    assert all(abs(a - b) <= 1 for a, b in zip(cube(phi, lam), cube(phi2, lam2)))


def test_exposure_across_the_date_line_and_with_ties(spark):
    day, at = datetime.date(2026, 6, 1), datetime.datetime(2026, 6, 1, 8)
    spots = {"east": (60.0, 179.9), "tie": (10.0, 20.0), "far": (-40.0, 0.0), "odd": (95.0, 0.0)}
    activity = spark.createDataFrame([(s, day, 3) for s in spots], "station_id string, date date, n_taken long")
    clean = spark.createDataFrame([(s, at, *p) for s, p in spots.items()], "station_id string, timestamp timestamp, latitude double, longitude double")
    air = spark.createDataFrame([("pm25", day, 60.0, -179.9, 15.0), ("pm25", day, 10.0, 20.1, 8.0), ("pm25", day, 10.0, 19.9, 16.0),
                                 ("pm10", day, 10.0, 20.0, 99.0), ("pm25", day, -40.0, 0.4, 50.0)],
                                "pollutant string, date date, latitude double, longitude double, value double")
    got = {r.station_id: (r.pm25, r.over_limit) for r in stations.cyclist_exposure(activity, clean, air).collect()}
    assert got["east"] == (15.0, False) and got["far"] == got["odd"] == (None, None) and got["tie"][0] in (8.0, 16.0)


def test_pollution_forecast_cleans_its_input_once(spark, data_root):
    files = plans.pollution_forecast(spark, str(data_root / "sf0.001")).inputFiles()
    assert files and not [file for file in files if "air_snapshots" in file or "weather_lines" in file]


def test_pollution_forecast(spark, data_root):
    folder = str(data_root / "sf0.01")
    clean = air_plans.air_clean(spark, folder).select("sensor_id", "pollutant", "date", "city", "value").cache()
    daily = weather_plans.city_daily_weather(spark, folder).cache()
    rows = air_sensors.pollution_forecast(clean, daily).collect()
    last = max(r.date for r in rows)
    first = last - datetime.timedelta(days=6)
    days, past, level = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in clean.collect():
        days[r.sensor_id, r.pollutant, r.date].append(r.value)
        if r.date < first:
            past[r.sensor_id, r.pollutant].append(r.value)
            level[r.pollutant].append(r.value)
    assert {(r.sensor_id, r.pollutant, r.date) for r in rows} == {key for key in days if key[2] >= first} and len(rows) > 100
    assert all(r.predicted_value >= 0 for r in rows)
    errors = defaultdict(list)
    for r in rows:
        errors[r.pollutant].append((abs(r.value - r.predicted_value), abs(
            r.value - statistics.fmean(past.get((r.sensor_id, r.pollutant)) or level[r.pollutant]))))
    # Each pollutant counts by its rows, in units of the error of always expecting the sensor's mean.
    ratio = sum(len(own) * sum(e for e, _ in own) / sum(plain for _, plain in own) for own in errors.values()) / len(rows)
    assert ratio <= 1.05
    # Readings of a day and later ones don't move its prediction.
    middle = first + datetime.timedelta(days=3)
    changed = clean.withColumn("value", F.when(F.col("date") >= F.lit(middle), F.col("value") * 3 + 40).otherwise(F.col("value")))
    before, after = ({(r.sensor_id, r.pollutant, r.date): r.predicted_value for r in found if r.date <= middle}
                     for found in (rows, air_sensors.pollution_forecast(changed, daily).collect()))
    assert before.keys() == after.keys() and all(math.isclose(before[k], after[k], abs_tol=1e-9) for k in before)


def test_forecast_learns_from_weather(spark):
    noise = random.Random(5)
    rows, weather = [], []
    for d in range(60):
        day, wind = datetime.date(2026, 6, 1) + datetime.timedelta(days=d), noise.uniform(0, 10)
        weather.append(("lyon", day, 20.0, wind, 9000.0))
        rows += [(f"s{k}", "pm10", day, "lyon", 60 + k - 3 * wind + noise.gauss(0, 1)) for k in range(8)]
    clean = spark.createDataFrame(rows, "sensor_id string, pollutant string, date date, city string, value double")
    daily = spark.createDataFrame(weather, "city string, date date, avg_temperature double, avg_wind_speed double, avg_visibility double")
    got = air_sensors.pollution_forecast(clean, daily).collect()
    start = min(r.date for r in got)
    usual = {s: statistics.fmean(v for t, _, d, _, v in rows if t == s and d < start) for s, *_ in rows}
    error, plain = (statistics.fmean(e) for e in zip(*[(abs(r.value - r.predicted_value), abs(r.value - usual[r.sensor_id])) for r in got]))
    assert len(got) == 56 and error < 0.6 * plain and {r.warning for r in got} == {True, False}


def test_forecast_without_past_or_weather(spark):
    day = datetime.date(2026, 6, 1)
    clean = spark.createDataFrame([(None, "no2", day, "lyon", 80.0), ("a", "pm25", day, "lille", 3.0)],
                                  "sensor_id string, pollutant string, date date, city string, value double")
    weather = spark.createDataFrame([], "city string, date date, avg_temperature double, avg_wind_speed double, avg_visibility double")
    got = air_sensors.pollution_forecast(clean, weather).collect()
    assert sorted((r.pollutant, r.predicted_value, r.warning) for r in got) == [("no2", 12.5, False), ("pm25", 7.5, False)]
    assert air_sensors.pollution_forecast(clean.limit(0), weather).count() == 0
