"""Bike alerts and indicators kept by streams: any split of files, late, repeated and correcting ones."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from urbanflux.operators import bikes as B
from urbanflux.plans import bikes as plans
from urbanflux.sources.bikes import bike_snapshot_scan
from urbanflux.sources.tables import load
from urbanflux.streaming import stations as S
from urbanflux.streaming.ingest import BIKE_LANDED


def alerts_of(clean):
    """The alerts over cleaned rows, station by station."""
    rows = [r for r in clean if r.bikes_known and r.station_id is not None and r.timestamp is not None]
    latest = max((r.timestamp for r in rows), default=None)
    own = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.timestamp):
        own[r.station_id].append(r)
    found = []
    for station, seen in own.items():
        for k, r in enumerate(seen):
            if r.bikes_available == 0 and (k == 0 or seen[k - 1].bikes_available > 0):
                end = next((s.timestamp for s in seen[k:] if s.bikes_available > 0), None)
                if (end or latest) - r.timestamp > datetime.timedelta(minutes=30):
                    found.append((station, r.timestamp, end, r.station_name, r.ville))
    return found


def land(snapshots, landing, parts):
    """Deal the snapshot files into parts that have nothing to do with their times, and land one after another."""
    for k in range(parts):
        snapshots.where(F.pmod(F.hash("snapshot_file"), F.lit(parts)) == k).coalesce(2).write.mode("append").parquet(landing)
        yield


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_over_shuffled_files(spark, data_root, tmp_path, folder):
    snapshots = load(spark, str(data_root / folder), "bike_snapshots").select(*BIKE_LANDED.fieldNames())
    root, landing = str(tmp_path / "out"), str(tmp_path / "landing")
    for _ in land(snapshots, landing, 3):
        S.start_station_alerts(spark, landing, root).awaitTermination()
    want = alerts_of(B.bike_clean_with_source(bike_snapshot_scan(snapshots), ("bikes_known",)).collect())
    assert same_rows(S.read_station_alerts(spark, root).collect(), want) == (True, "") and want


def test_late_rows_raise_split_and_withdraw_alerts(spark, tmp_path):
    root, landing = str(tmp_path / "out"), str(tmp_path / "landing")
    midnight = datetime.datetime(2026, 6, 2)

    def after(*readings, file="b"):
        """Land one file of (station, minutes after midnight, bikes) and return the alerts as minutes."""
        rows = [(f"velos/snapshot_{file}.json", midnight, k, station, "Gare", 45.0, 4.0, bikes, 9, "net", "Lyon",
                 (midnight + datetime.timedelta(minutes=m)).strftime("%Y-%m-%dT%H-%M-%SZ")) for k, (station, m, bikes) in enumerate(readings)]
        spark.createDataFrame(rows, BIKE_LANDED).coalesce(1).write.mode("append").parquet(landing)
        S.start_station_alerts(spark, landing, root).awaitTermination()
        minutes = lambda t: None if t is None else (t - midnight).total_seconds() / 60
        return sorted((r.station_id, minutes(r.empty_since), minutes(r.refilled_at)) for r in S.read_station_alerts(spark, root).collect())

    assert after(("a", -20, 0), ("b", 10, 5)) == []  # exactly 30 minutes
    assert after(("b", 11, 5)) == [("a", -20, None)]  # silent for longer, across midnight
    assert after(("a", 60, 0), ("a", 70, 3)) == [("a", -20, 70)]
    assert after(("a", 20, 1)) == [("a", -20, 20)]  # split: the rest lasts 10 minutes
    assert after(("a", -10, 2)) == []
    assert after(("a", -10, None), ("a", 20, None), file="a") == [("a", -20, 70)]  # an earlier file did not count bikes then


@pytest.mark.parametrize("folder, parts", [("sf0.001", 3), ("odd", 2)])
def test_indicators_equal_a_full_run(spark, data_root, tmp_path, folder, parts):
    base = str(data_root / folder)
    snapshots = load(spark, base, "bike_snapshots").select(*BIKE_LANDED.fieldNames())
    root, landing = str(tmp_path / "out"), str(tmp_path / "landing")
    for _ in land(snapshots, landing, parts):
        S.start_bike_indicators(spark, landing, root).awaitTermination()
    snapshots.limit(500).write.mode("append").parquet(landing)  # landed twice
    S.start_bike_indicators(spark, landing, root).awaitTermination()
    got = S.read_bike_indicators(spark, root)
    for name in S.INDICATORS:
        want = getattr(plans, name)(spark, base)
        mine = got.where(F.col("table_name") == name).select(*want.columns)
        assert same_rows(mine.collect(), want.collect()) == (True, ""), name


def test_indicators_read_only_the_days_of_new_rows(spark, data_root, tmp_path):
    """Cleaned days that a batch does not touch are not opened: one that is unreadable stops nothing."""
    snapshots = load(spark, str(data_root / "sf0.001"), "bike_snapshots").select(*BIKE_LANDED.fieldNames())
    root, landing = tmp_path / "out", str(tmp_path / "landing")
    early = F.col("timestamp") < "2026-07-01"
    snapshots.where(early).write.parquet(landing)
    S.start_bike_indicators(spark, landing, str(root)).awaitTermination()
    for file in (root / "cleaned" / "date=2026-06-10").glob("*.parquet"):
        file.write_bytes(b"made up, not a table")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    snapshots.where(F.col("timestamp") >= "2026-07-02").write.mode("append").parquet(landing)
    S.start_bike_indicators(spark, landing, str(root)).awaitTermination()
    assert S.read_bike_indicators(spark, str(root)).count() > 0
