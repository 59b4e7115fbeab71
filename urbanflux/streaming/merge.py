"""Merging a micro-batch into a keep-first table, safely under replays and late data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflux.functions.dedup import keep_first
from urbanflux.sinks.files import read_layer, write_partitions


def layer_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` already holds a written table (the folder exists)."""
    try:
        spark.read.schema("probe int").parquet(path)
        return True
    except AnalysisException:
        return False


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Use the cluster's checkpoint folder (``spark.checkpoint.dir``); set ``fallback`` only when none is set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or fallback)


def _matching(table: DataFrame, others: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """A semi or anti join on columns in which null equals null."""
    named = others.select(*[F.col(c).alias(f"__{c}") for c in columns])
    return table.join(named, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns]), how)


def in_partitions(rows: DataFrame, column: str) -> Column:
    """A filter for the dates present in ``rows``, null included, by which Spark skips all other partitions.

    The dates pass through the driver; there are no more of them than days on the calendar.
    """
    dates = [row[0] for row in rows.select(column).distinct().collect()]
    known = F.col(column).isin([date for date in dates if date is not None])
    return known | F.col(column).isNull() if None in dates else known


def merge_keep_first(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType,
                     keys: Sequence[str], order: Sequence[str], partition_by: Sequence[str],
                     locate: Sequence[str]) -> DataFrame:
    """Merge ``batch`` rows into the table at ``path`` keeping, per key, the row with the smallest ``order``.

    Null keys are equal to each other. ``locate`` are the partition columns that the key determines, such as the
    date of its time. Only the batch's own dates are read from the table, however long its history. Every partition holding a row that shares a key with
    the batch, and every partition the batch writes to, is recomputed from
    its current rows plus the batch and replaced (dynamic overwrite). The
    recomputed rows are checkpointed to the shared checkpoint folder first,
    so the partitions are never read while they are being replaced. A
    replayed batch recomputes the same rows, so replays are harmless.

    A partition whose last row has moved to another one gets a marker row, as an
    overwrite leaves partitions without rows alone; :func:`read_merged` drops markers.
    Returns the partitions that were replaced.
    """
    batch = batch.select(*schema.fieldNames())
    partitions = list(partition_by)
    affected = batch.select(*partitions).distinct()
    candidates = batch
    if layer_exists(spark, path):
        table = read_merged(spark, path, schema, order)
        for column in locate:
            table = table.where(in_partitions(batch, column))
        touched = batch.select(*locate, *keys).distinct()
        matched = _matching(table, touched, [*locate, *keys], "left_semi")
        affected = affected.unionByName(matched.select(*partitions)).distinct()
        candidates = _matching(table, affected, partitions, "left_semi").unionByName(batch)
    affected = affected.checkpoint(eager=True)
    winners = keep_first(candidates, list(keys), list(order)).checkpoint(eager=True)
    emptied = _matching(affected, winners.select(*partitions).distinct(), partitions, "left_anti")
    markers = emptied.select(*[F.col(f.name) if f.name in partitions else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in schema.fields])
    write_partitions(winners.unionByName(markers), path, partition_by)
    return affected


def read_merged(spark: SparkSession, path: str, schema: T.StructType, order: Sequence[str]) -> DataFrame:
    """The rows of a merged table, none before its first batch. Each has a place it was landed at,
    which markers lack."""
    if not layer_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_layer(spark, path, schema).where(F.col(order[0]).isNotNull())
