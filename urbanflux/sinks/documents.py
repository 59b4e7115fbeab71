"""Landing snapshot records as JSON documents, one per poll round, and reading them back."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from urbanflux.functions.types import schema

from urbanflux.sources.bikes import SNAPSHOT_RECORD_FIELDS, SNAPSHOT_RECORD_SCHEMA, snapshot_id_of


def write_files(files: DataFrame, root: str) -> int:
    """Write each row of ``file_path, text`` as a UTF-8 file below ``root``; returns how many.

    ``root`` is a path or URI that all executors can write to. A file appears under its name
    when it is complete, and one that exists is replaced, so a task may run again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(f"{root}/{row['file_path']}")
                folder, _, name = path.rpartition("/")
                partial = f"{folder}/_{TaskContext.get().taskAttemptId()}-{name}"
                store.create_dir(folder)
                with store.open_output_stream(partial) as out:
                    out.write((row["text"] or "").encode())
                store.move(partial, path)
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    return files.select("file_path", "text").mapInArrow(run, "n bigint").agg(F.sum("n")).first()[0] or 0


def write_snapshot_documents(records: DataFrame, path: str) -> None:
    """Write one JSON array per distinct ``timestamp`` (a poll round) as ``snapshot_<timestamp>.json``.

    Elements are ordered by ``network_id`` then ``pos``, keep every key (nulls included) and keep
    non-ASCII text as is. A round is one document of at most some megabytes; a round without
    records writes nothing. Writing again replaces documents of the same name.
    """
    record = F.struct("network_id", "pos", F.struct(*SNAPSHOT_RECORD_FIELDS).alias("record"))
    rounds = records.groupBy(F.concat(F.lit("snapshot_"), F.col("timestamp"), F.lit(".json")).alias("file_path")).agg(
        F.array_sort(F.collect_list(record)).alias("rows"))
    body = F.to_json(F.transform("rows", lambda row: row["record"]), {"ignoreNullFields": "false"})
    if not write_files(rounds.select("file_path", body.alias("text")), path):  # writing no rows makes the folder
        records.sparkSession.createDataFrame([], "value string").write.mode("append").text(path)


def scanned_records(documents: DataFrame) -> DataFrame:
    """The records of snapshot documents given whole as ``snapshot_id, value``: one row per array element.

    Returns ``snapshot_id``, ``pos`` (0-based position in the array) and the record fields.
    """
    parsed = documents.select("snapshot_id", F.posexplode(
        F.from_json("value", ArrayType(schema(SNAPSHOT_RECORD_SCHEMA)))).alias("pos", "r"))
    return parsed.select("snapshot_id", F.col("pos").cast("int"), *[F.col(f"r.{f}").alias(f) for f in SNAPSHOT_RECORD_FIELDS])


def snapshot_records(documents: DataFrame) -> DataFrame:
    """These records with ``snapshot_file`` (``velos/<snapshot id>.json``) in place of the snapshot id."""
    return scanned_records(documents).select(
        F.concat(F.lit("velos/"), F.col("snapshot_id"), F.lit(".json")).alias("snapshot_file"), "pos", *SNAPSHOT_RECORD_FIELDS)


def snapshot_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every landed document under ``path`` whole, as ``snapshot_id, value``."""
    return spark.read.text(path, wholetext=True).select(snapshot_id_of(F.col("_metadata.file_path")).alias("snapshot_id"), "value")


def read_snapshot_documents(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot records of every landed document under ``path``."""
    return snapshot_records(snapshot_documents(spark, path))
