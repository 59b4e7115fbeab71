"""Landed files read as they are: weather CSV, air documents and bike snapshots in their folders.

A collector run of air or bikes is at most some megabytes; its file is one row until it is taken
apart, so its elements keep their order. Weather files may have any size and are read in blocks.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from urbanflux.functions.geo import seal
from urbanflux.sinks.documents import read_snapshot_documents, scanned_records, snapshot_documents, snapshot_records
from urbanflux.sources.bikes import snapshot_id_of
from urbanflux.sources.tables import LANDED_SCHEMAS

WEATHER_FOLDER, AIR_FOLDER, BIKE_FOLDER = "meteo/bronze", "pollution", "velos"


def whole_files(reader, root: str, folder: str, suffix: str) -> DataFrame:
    """``file_path`` below ``root`` and ``value``, the whole text, of each file with a suffix.

    ``reader`` is ``spark.read``, or ``spark.readStream`` for the files that land from now on.
    """
    return (reader.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}")
            .text(f"{root.rstrip('/')}/{folder}", wholetext=True)
            .select(_below(folder, "_metadata.file_path"), "value"))


def _below(folder: str, path: str) -> Column:
    return F.regexp_extract(path, rf".*/({folder}/.*)$", 1).alias("file_path")


def _weather_files(spark: SparkSession):
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")


def weather_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the CSV files in the weather year folders, as ``file_path, line_no, line``.

    Several tasks share a large file. ``line_no`` rises from line to line of a file, but is no count
    of its lines: the upper bits hold where a task's block starts, in MB, the lower 33 the lines the task has read.
    """
    read = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    block = F.shiftleft(F.shiftright("_metadata.file_block_start", 20), 33)
    return (_weather_files(spark).option("lineSep", "\n").text(f"{root.rstrip('/')}/{WEATHER_FOLDER}")
            .select(_below(WEATHER_FOLDER, "_metadata.file_path"), (block + read).alias("line_no"), F.col("value").alias("line")))


def weather_file_headers(spark: SparkSession, root: str) -> DataFrame:
    """The first line of each of these CSV files but empty ones, as ``file_path, line``. No more of a file is read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            lines = []
            for uri in batch["uri"].to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                with io.BufferedReader(store.open_input_file(path)) as file:
                    lines.append(file.readline().removesuffix(b"\n").decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([batch["file_path"], pa.array(lines, pa.string())], ["file_path", "line"])

    files = _weather_files(spark).format("binaryFile").load(f"{root.rstrip('/')}/{WEATHER_FOLDER}")
    return files.select(_below(WEATHER_FOLDER, "path"), F.col("_metadata.file_path").alias("uri")).mapInArrow(
        run, "file_path string, line string")


def air_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """The air documents in the date folders, as ``file_path, results``; null results where a file is no such document."""
    return air_documents(whole_files(spark.read, root, AIR_FOLDER, ".json"))


def air_documents(files: DataFrame) -> DataFrame:
    """Air documents given whole as ``file_path, value``. A field that can't be read is null and spoils nothing else.

    Each text is parsed once, also where a later step asks for documents with results alone.
    """
    results = StructType.fromDDL(LANDED_SCHEMAS["air_snapshots"])["results"]
    return seal(files, F.from_json("value", StructType([results]))["results"].alias("results")).drop("value")


def bike_records(files: DataFrame) -> DataFrame:
    """The records of bike snapshot documents given whole as ``file_path, value``."""
    return snapshot_records(files.select(snapshot_id_of(F.col("file_path")).alias("snapshot_id"), "value"))


def bike_file_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of the bike snapshot documents, as ``snapshot_file, pos`` and the record's fields."""
    return read_snapshot_documents(spark, f"{root.rstrip('/')}/{BIKE_FOLDER}")


def bike_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """The same records with their ``snapshot_id``, which is taken from the path once per document."""
    return scanned_records(snapshot_documents(spark, f"{root.rstrip('/')}/{BIKE_FOLDER}"))


def is_air_document(value: Column) -> Column:
    """Whether a text is a JSON object with the key ``results``."""
    return F.try_variant_get(F.try_parse_json(value), "$.results", "variant").isNotNull()


def is_bike_document(value: Column) -> Column:
    """Whether a text is a JSON array."""
    return F.try_variant_get(F.try_parse_json(value), "$", "array<variant>").isNotNull()


def unreadable_documents(spark: SparkSession, root: str) -> DataFrame:
    """``file_path`` of the air and bike files that hold no JSON document, to be reported.

    Files are read through without building their values; only one that is neither an array nor
    an object to its end is parsed.
    """
    both = whole_files(spark.read, root, AIR_FOLDER, ".json").unionByName(whole_files(spark.read, root, BIKE_FOLDER, ".json"))
    read = F.coalesce(F.json_array_length("value"), F.size(F.json_object_keys("value")),
                      F.when(F.try_parse_json("value").isNotNull(), 1))
    return both.where(read.isNull()).select("file_path")
