"""Landed files of every feed read from their folders, damaged ones included."""

from __future__ import annotations

from urbanflux.sources import files


def test_landed_files_give_their_rows(spark, tmp_path):
    def land(path: str, data: bytes) -> None:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(data)

    # Made-up files: one of each kind, an empty one, and two that were cut short.
    land("meteo/bronze/2026/07149099999.csv", '"STATION","DATE"\n"é","x"\n'.encode())
    land("meteo/bronze/2026/07150099999.csv", b"")
    land("pollution/date=2026-06-01/snapshots_100000.json",
         b'{"results":[{"location":{"id":1},"sensors":[{"id":9,"parameter":{"name":"pm25"},"value":5.0}]}]}')
    land("pollution/date=2026-06-02/snapshots_100000.json", b'{"results":[{"loc')
    land("velos/snapshot_2026-06-01T10-00-00Z.json", b'[{"station_id":"a",\n"bikes_available":3},{"station_id":"b"}]')
    land("velos/snapshot_2026-06-01T11-00-00Z.json", b'[{"station')
    root = str(tmp_path)
    lines = files.weather_file_lines(spark, root).where("line <> ''").orderBy("line_no").collect()
    assert [tuple(r) for r in lines] == [("meteo/bronze/2026/07149099999.csv", 0, '"STATION","DATE"'),
                                         ("meteo/bronze/2026/07149099999.csv", 1, '"é","x"')]
    air = {r.file_path: r.results for r in files.air_file_documents(spark, root).collect()}
    assert air["pollution/date=2026-06-01/snapshots_100000.json"][0].sensors[0].value == 5.0
    assert not air["pollution/date=2026-06-02/snapshots_100000.json"]
    bikes = files.bike_file_records(spark, root).where("station_id is not null").orderBy("pos").collect()
    assert [(r.snapshot_file, r.pos, r.station_id, r.bikes_available) for r in bikes] == [
        ("velos/snapshot_2026-06-01T10-00-00Z.json", 0, "a", 3), ("velos/snapshot_2026-06-01T10-00-00Z.json", 1, "b", None)]
    assert sorted(r.file_path for r in files.unreadable_documents(spark, root).collect()) == [
        "pollution/date=2026-06-02/snapshots_100000.json", "velos/snapshot_2026-06-01T11-00-00Z.json"]


def test_large_weather_file_is_shared_out(spark, tmp_path):
    # Made-up lines, 3 MB in all, read in blocks of 1 MB.
    written = ['"STATION","DATE"', *(f'"07149099999","made-up line {n:07}"' for n in range(80_000))]
    path = tmp_path / "meteo/bronze/2026/07149099999.csv"
    path.parent.mkdir(parents=True)
    path.write_text("\n".join(written))
    (path.parent / "07150099999.csv").write_text("")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        lines = files.weather_file_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() >= 3
        assert [r.line for r in sorted(lines.collect(), key=lambda r: r.line_no)] == written
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    heads = {r.file_path: r.line for r in files.weather_file_headers(spark, str(tmp_path)).collect()}
    assert heads == {"meteo/bronze/2026/07149099999.csv": written[0]}
