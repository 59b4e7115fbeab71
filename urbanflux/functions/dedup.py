"""Keep-first deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``order`` (ascending, nulls first).

    Null keys group together. Spark keeps only the first row of each key in every
    task before it shuffles, so a key repeated millions of times (a stuck sensor, a
    re-landed file) sends one row per task. Rows with equal ordering values must be
    copies of each other, as landed records with the same position are.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(_RANK, rank).where(F.col(_RANK) == 1).drop(_RANK)
