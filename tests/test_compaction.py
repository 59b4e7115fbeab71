"""Rewriting cleaned layers into few ordered files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from urbanflux.plans import air, bikes, runs, weather
from urbanflux.plans.layers import Lake
from urbanflux.session import lake_dir
from urbanflux.sinks import compaction as K


def test_layers_keep_their_rows(spark, data_root):
    base = str(data_root / "odd")
    report = {r.layer: r for r in runs.cleaned_layer_compaction(spark, base).collect()}
    lake = Lake(lake_dir(spark, base, "cleaned_layer_compaction"))
    for layer, clean in {"weather": weather.weather_clean, "bikes": bikes.bike_clean, "air": air.air_clean}.items():
        want, got = clean(spark, base), K.read_compacted(spark, lake.compacted(layer))
        assert same_rows(got.collect(), want.collect()) == (True, "")
        assert got.dtypes == want.dtypes
        assert report[layer].n_rows == want.count() and report[layer].files_after <= 2 < report[layer].files_before


def test_few_files_each_with_neighbouring_rows(spark, tmp_path):
    table = spark.range(200_000).select((F.col("id") % 20).cast("string").alias("station"), F.xxhash64("id").alias("value"),
                                        F.when(F.col("id") % 3 > 0, F.col("id")).alias("maybe")).repartition(40)
    table = table.unionByName(table.limit(7).select("station", "value", "maybe"))  # repeated rows stay
    table = table.checkpoint()
    # A source size far too large, as many small files have, still ends in files of the size asked for.
    n_rows, n_files = K.compact(table, 50 << 20, str(tmp_path / "out"), ("station", "value"), 1 << 19)
    written = K.read_compacted(spark, str(tmp_path / "out"))
    count, size = K.data_files(spark, str(next(p for p in (tmp_path / "out").iterdir() if p.name == written.inputFiles()[0].split("/")[-2])))
    assert n_rows == 200_007 and count == n_files <= -(-size // (1 << 19)) + 1 and n_files > 2
    assert K.fingerprint(written) == K.fingerprint(table)
    files = written.select("station", F.col("_metadata.file_path").alias("file")).distinct().groupBy("station").count()
    spread = files.agg(F.max("count")).first()[0]
    assert spread <= 2


def test_a_stopped_or_wrong_run_leaves_the_version_before(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        K.read_compacted(spark, root)
    K.compact(spark.range(10), 1, root, ["id"])
    spark.range(3).write.parquet(f"{root}/stopped")  # written, but its run ended before it was entered
    prints = iter([(20, 1), (19, 1)])
    monkeypatch.setattr(K, "fingerprint", lambda table: next(prints))
    with pytest.raises(RuntimeError):
        K.compact(spark.range(20), 1, root, ["id"])
    monkeypatch.undo()
    assert K.read_compacted(spark, root).count() == 10
    K.compact(spark.range(30), 1, root, ["id"])
    assert K.read_compacted(spark, root).count() == 30


def test_source_rows_are_read_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    K.compact(spark.range(1000).mapInArrow(count, "id long"), 1, str(tmp_path / "out"), ["id"])
    assert reads.value == 1000
