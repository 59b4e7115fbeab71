"""Row order of the sorted reports, and the estimated distinct count against the exact one."""

from __future__ import annotations

import pytest

from urbanflux.plans import air, bikes, weather


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _is_sorted(values, reverse=False):
    pairs = list(zip(values, values[1:]))
    return all((a >= b) if reverse else (a <= b) for a, b in pairs)


def test_station_ranking_is_by_mean_fullness(spark, folder):
    rows = bikes.station_ranking(spark, folder).collect()
    # Sorting uses the unrounded mean, so the rounded column can only tie, never rise.
    assert _is_sorted([r["avg_fill"] for r in rows], reverse=True)


def test_alerts_are_most_frequent_first(spark, folder):
    for fn in (bikes.stations_near_empty, bikes.stations_saturated):
        assert _is_sorted([r["n_alerts"] for r in fn(spark, folder).collect()], reverse=True)


def test_aqi_ranking_directions_and_limit(spark, folder):
    desc = [r["aqi_score"] for r in air.aqi_ranking(spark, folder).collect()]
    present = [v for v in desc if v is not None]
    assert _is_sorted(present, reverse=True) and desc[:len(present)] == present
    asc = [r["aqi_score"] for r in air.aqi_ranking(spark, folder, direction="asc").collect()]
    assert _is_sorted([v for v in asc if v is not None])
    top = [r["aqi_score"] for r in air.aqi_ranking(spark, folder, n=5).collect()]
    assert top == present[:5]


def test_long_format_order(spark, folder):
    rows = air.air_long_format(spark, folder).collect()
    keys = [(r["label"], -(r["value"]) if r["value"] is not None else float("inf")) for r in rows]
    assert keys == sorted(keys)


def test_calendar_orders(spark, folder):
    by_month = [(r["month"], r["year"]) for r in weather.anomalies_by_month(spark, folder).collect()]
    assert by_month == sorted(by_month)
    series = [(r["year"], r["season_order"]) for r in weather.seasonal_series(spark, folder).collect()]
    assert series == sorted(series)
    assert {r["season"] for r in weather.seasonal_series(spark, folder).collect()} <= {"Hiver", "Printemps", "Ete", "Automne"}


def test_distinct_station_estimate_within_five_percent(spark, folder):
    exact = {r["city"]: (r["n_stations"], r["total_bikes"]) for r in bikes.city_bike_balance(spark, folder).collect()}
    est = {r["city"]: (r["n_stations_est"], r["total_bikes"]) for r in bikes.city_bike_balance_approx(spark, folder).collect()}
    assert set(est) == set(exact)
    for city, (n, bikes_total) in exact.items():
        assert abs(est[city][0] - n) <= 0.05 * n
        assert est[city][1] == bikes_total
