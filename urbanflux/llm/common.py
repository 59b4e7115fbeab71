"""Steps the text operators share: ASCII case folding, local names in expressions, written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

_local_roots: dict[str, str] = {}


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def share_code(spark: SparkSession) -> None:
    """Let Python workers on this machine import the library from where this process has it.

    On a cluster the library is installed on every machine or sent with ``--py-files``.
    """
    if spark.sparkContext.master.startswith("local"):
        own = str(Path(__file__).resolve().parents[2])
        paths = [p for p in spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep) if p and p != own]
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([own, *paths])


def scratch_root(spark: SparkSession) -> str:
    """The folder for tables written between steps, shared by all executors.

    It is ``spark.checkpoint.dir``. A session on one machine may leave that unset and
    gets a temporary folder; on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    app = spark.sparkContext.applicationId
    if app not in _local_roots:
        _local_roots[app] = tempfile.mkdtemp(prefix="urbanflux-")
    return _local_roots[app]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under the shared folder."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that survive the loss of an executor, and
    what stands before them runs once.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
