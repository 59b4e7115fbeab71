"""Streams over landed JSON documents: restarts, late, repeated and damaged files, readings without a sensor."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from urbanflux.operators import air as A
from urbanflux.operators import bikes as B
from urbanflux.sources.bikes import SNAPSHOT_RECORD_FIELDS, bike_snapshot_scan
from urbanflux.sources.files import air_file_documents, bike_file_records
from urbanflux.streaming import ingest as SI


def put(root, name, text):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def bike(station, time, bikes, name="Gare"):
    return dict(zip(SNAPSHOT_RECORD_FIELDS, [station, name, 45.76, 4.84, bikes, 10, "réseau", "Lyon", time]))


def location(lat, sensors):
    return {"location": {"id": 1, "name": "x", "locality": "", "coordinates": {"latitude": lat[0], "longitude": lat[1]}},
            "sensors": [{"id": i, "parameter": {"name": "pm25", "units": "µg/m³"}, "value": v, "datetime": t} for i, v, t in sensors]}


LYON, PARIS = (45.76, 4.84), (48.86, 2.35)


@pytest.mark.parametrize("per_batch", [1, None])
def test_bike_documents(spark, tmp_path, per_batch):
    root, table, report, checkpoint = tmp_path / "in", *[str(tmp_path / n) for n in ("table", "report", "checkpoint")]
    run = lambda: SI.start_bike_document_stream(spark, str(root), table, report, checkpoint, per_batch).awaitTermination()
    first, second, late = "2026-06-02T10-00-00Z", "2026-06-02T10-10-00Z", "2026-06-01T23-50-00Z"
    put(root, f"velos/snapshot_{second}.json", json.dumps([bike("a", second, 5), bike("b", first, 1)], indent=2))
    put(root, "velos/snapshot_broken.json", "[{ made up, cut off")
    run()
    # Lands later but is the earlier snapshot, so its row for station b at the shared time wins.
    put(root, f"velos/snapshot_{first}.json", json.dumps([bike("b", first, 2), bike("b", first, 3), bike(None, "n/a", 4)]))
    put(root, f"velos/snapshot_{late}.json", json.dumps([bike("a", late, 7)]))
    put(root, "velos/snapshot_empty.json", "[]")
    run()
    run()
    got = SI.read_bike_stream_table(spark, table).collect()
    want = B.bike_clean(bike_snapshot_scan(bike_file_records(spark, str(root)))).collect()
    assert same_rows(got, want) == (True, "") and sorted(r.bikes_available for r in got) == [2, 4, 5, 7]
    assert [r.file_path for r in SI.read_document_report(spark, report).collect()] == ["velos/snapshot_broken.json"]


@pytest.mark.parametrize("per_batch", [1, None])
def test_air_documents(spark, tmp_path, per_batch):
    root, table, report, checkpoint = tmp_path / "in", *[str(tmp_path / n) for n in ("table", "report", "checkpoint")]
    run = lambda: SI.start_air_document_stream(spark, str(root), table, report, checkpoint, per_batch).awaitTermination()
    time = "2026-06-02T10:00:00Z"
    # A sensor without an id reports from two cities; a value is text; one file holds something else.
    put(root, "pollution/date=2026-06-02/snapshots_120000.json",
        json.dumps({"results": [location(LYON, [(None, 5.0, time), (7, "high", time), (8, 3.5, time)])]}))
    put(root, "pollution/date=2026-06-02/snapshots_130000.json", json.dumps({"error": "made up"}))
    put(root, "pollution/date=2026-06-02/snapshots_140000.json", json.dumps({"results": None}))
    run()
    put(root, "pollution/date=2026-06-01/snapshots_230000.json",
        json.dumps({"results": [location(PARIS, [(None, 6.0, time), (8, 9.0, time), (9, 1.0, None)])]}))
    run()
    got = SI.read_air_stream_table(spark, table).collect()
    want = A.air_clean(air_file_documents(spark, str(root))).collect()
    assert same_rows(got, want) == (True, "")
    assert sorted((r.sensor_id or "", r.city, r.value) for r in got) == [("", "paris", 6.0), ("8", "paris", 9.0), ("9", "paris", 1.0)]
    assert [r.file_path for r in SI.read_document_report(spark, report).collect()] == \
        ["pollution/date=2026-06-02/snapshots_130000.json"]


def test_new_documents_are_looked_up_in_a_bounded_number_of_tasks(spark, tmp_path):
    for k in range(250):
        put(tmp_path, f"in/pollution/date=2026-06-02/snapshots_{k:06}.json", json.dumps({"results": []}))
    query = SI.start_air_document_stream(spark, *[str(tmp_path / n) for n in ("in", "table", "report", "checkpoint")])
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(tracker.getStageInfo(stage).numTasks for stage in stages if tracker.getStageInfo(stage)) <= 200
