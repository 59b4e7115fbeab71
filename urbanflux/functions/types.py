"""Building Spark schemas without a running session."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
          "timestamp": T.TimestampType(), "date": T.DateType(), "boolean": T.BooleanType()}


def schema(columns: str) -> T.StructType:
    """A struct type from ``"name type, name type, ..."`` with simple types only."""
    fields = []
    for part in columns.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)
