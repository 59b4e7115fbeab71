"""Rewriting a table of many small files into few, ordered ones.

Each rewrite goes to a folder of its own. Only when it is known to hold exactly the rows of its
source is it entered in the list of versions, which readers follow. So a run may stop at any
point: readers stay with the version before, and never see a row missing or twice.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflux.functions.types import schema

FILE_BYTES = 64 << 20
VERSIONS = schema("number int, folder string, n_rows bigint, n_files bigint")


def data_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and total bytes of the Parquet files below ``path``; their contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(path).agg(F.count("*"), F.sum("length")).first())
    return files[0], files[1] or 0


def fingerprint(table: DataFrame) -> tuple:
    """Row count and sum of row hashes: equal for the same rows in any order."""
    return tuple(table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())


def _versions(spark: SparkSession, root: str) -> DataFrame:
    spark.createDataFrame([], VERSIONS).write.mode("append").parquet(f"{root}/versions")  # makes the folder
    return spark.read.schema(VERSIONS).parquet(f"{root}/versions")


def compact(table: DataFrame, source_bytes: int, root: str, order: Sequence[str], file_bytes: int = FILE_BYTES) -> tuple[int, int]:
    """Rewrite ``table`` below ``root`` into files of about ``file_bytes``; returns their rows and number.

    Rows are dealt out and sorted by ``order``, so rows that agree on its first columns lie side by
    side and a filter on them opens few files. Small files take more room than their rows need:
    where ``source_bytes`` gave too many files, the result is rewritten once more by its own size.
    The source is kept while it is checked, dealt out and written, so its files are opened once.
    """
    table = table.persist()
    try:
        return _compact(table, source_bytes, root, order, file_bytes)
    finally:
        table.unpersist()


def _compact(table: DataFrame, source_bytes: int, root: str, order: Sequence[str], file_bytes: int) -> tuple[int, int]:
    spark = table.sparkSession
    expected, rows = fingerprint(table), table
    n_files = max(1, math.ceil(source_bytes / file_bytes))
    while True:
        folder = uuid.uuid4().hex
        rows.repartitionByRange(n_files, *order).sortWithinPartitions(*order).write.parquet(f"{root}/{folder}")
        rows = spark.read.schema(table.schema).parquet(f"{root}/{folder}")
        written, size = data_files(spark, f"{root}/{folder}")
        needed = max(1, math.ceil(size / file_bytes))
        if written <= needed + 1:
            break
        n_files = needed
    if fingerprint(rows) != expected:
        raise RuntimeError(f"{root}/{folder} does not hold the rows of its source; the version before stays in use")
    number = _versions(spark, root).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    spark.createDataFrame([(number, folder, expected[0], written)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return expected[0], written


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete version of a rewritten table."""
    latest = _versions(spark, root).orderBy(F.desc("number"), "folder").first()
    if latest is None:
        raise FileNotFoundError(f"{root} has no complete version")
    return spark.read.parquet(f"{root}/{latest.folder}")
