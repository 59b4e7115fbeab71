"""Writing layers as Parquet: partitioned Silver tables and whole Gold tables."""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How Spark names the folder of a partition without a value, and the characters it writes as %XX.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = (),
                     whole_layer: bool = False) -> None:
    """Write Parquet (Snappy) partitioned by ``partition_by``, replacing only the partitions present.

    Dynamic partition overwrite makes a rerun over the same input rewrite
    exactly the partitions it covers and leave the others alone. With
    ``whole_layer`` the rows are all the layer should hold, and partitions
    without rows go: a late file may take the last row of one. Rows are
    rebalanced on the partition columns, so each partition is written by
    few tasks while adaptive execution splits a partition that holds a large
    share of the rows into several files; rows are sorted within each file.
    """
    out = df.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole_layer else "dynamic")
        .option("compression", "snappy")
        .partitionBy(*partition_by)
        .parquet(path))


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a folder of the local (or a mounted) file system; None where it lies in another store."""
    if path.startswith("/"):
        path = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS").rstrip("/") + path
    return "/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else None


def write_small_partitions(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Replace a whole layer that has very many small partitions, such as one per landed document.

    Layout and format are those of :func:`write_partitions`. On a local or mounted file system
    Hadoop starts a process for each file it creates, which takes many times longer than writing
    some rows. There each task writes its partitions with Arrow, one file each, into a new folder,
    whose contents take the place of the layer when all are complete.
    """
    spark, target = df.sparkSession, local_folder(df.sparkSession, path)
    if target is None:
        write_partitions(df, path, partition_by, sort_by, whole_layer=True)
        return
    new = f"{os.path.dirname(target)}/_{os.path.basename(target)}-{uuid.uuid4().hex}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import compute, parquet

        writer, partition, folder = None, None, ""
        partial, n_files = f"_{TaskContext.get().taskAttemptId()}", 0

        def finish() -> None:  # a file gets its name when complete, so a task may run again
            if writer:
                writer.close()
                os.replace(f"{folder}/{partial}", f"{folder}/part-0.snappy.parquet")

        for batch in batches:
            runs = compute.run_end_encode(compute.binary_join_element_wise(*[batch[c] for c in partition_by], "\0"))
            rows, start = batch.select([c for c in batch.schema.names if c not in partition_by]), 0
            for values, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if values != partition:
                    finish()
                    partition, n_files = values, n_files + 1
                    folder = "/".join([new, *(f"{c}={ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', value)}"
                                              for c, value in zip(partition_by, values.split("\0")))])
                    os.makedirs(folder, exist_ok=True)
                    writer = parquet.ParquetWriter(f"{folder}/{partial}", rows.schema, compression="snappy", store_schema=False)
                writer.write_batch(rows.slice(start, end - start))
                start = end
        finish()
        yield pa.RecordBatch.from_arrays([pa.array([n_files])], ["n"])

    names = {c: F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit(NO_VALUE)) for c in partition_by}
    rows = df.withColumns(names).repartition(*partition_by).sortWithinPartitions(*partition_by, *sort_by)
    os.makedirs(new)
    try:
        rows.mapInArrow(run, "n bigint").agg(F.sum("n")).collect()
        spark.createDataFrame([], df.schema).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        for name in os.listdir(new):
            os.rename(f"{new}/{name}", f"{target}/{name}")
    finally:
        shutil.rmtree(new, ignore_errors=True)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole table (Parquet, Snappy), optionally split into folders by ``partition_by``."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_layer(spark: SparkSession, path: str, schema: T.StructType, skip_unreadable: bool = False) -> DataFrame:
    """Every Parquet file under ``path`` as one table, columns matched by name.

    A column missing from a file is null for its rows. A file that cannot be
    read is an error, since what is read may replace what is stored;
    reports may pass ``skip_unreadable`` to go on without it. Partition folders (``name=value``) become columns when
    they are part of ``schema``.
    """
    return (spark.read.schema(schema)
            .option("ignoreCorruptFiles", str(skip_unreadable).lower())
            .option("recursiveFileLookup", "false")
            .parquet(path))
