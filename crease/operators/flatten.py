"""Lateral flattening of nested columns.

Each helper adds one generator to the plan (Spark's ``Generate`` node) and
drops the consumed column, so chains of flattens stay narrow: no shuffle,
one pass over the parent rows.

- ``flatten_array``: one row per element with its 1-based position; an
  empty or NULL array drops the parent row.
- ``flatten_array_outer``: as above, keeping the parent with NULLs.
- ``flatten_map`` / ``flatten_map_outer``: one row per entry (key, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _rest(df: DataFrame, consumed: str) -> list[str]:
    return [c for c in df.columns if c != consumed]


def flatten_array(df: DataFrame, column: str, value: str, position: str | None = None) -> DataFrame:
    if position is None:
        return df.select(*_rest(df, column), F.explode(column).alias(value))
    out = df.select(*_rest(df, column), F.posexplode(column).alias("_pos", value))
    return out.withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")


def flatten_array_outer(df: DataFrame, column: str, value: str, position: str | None = None) -> DataFrame:
    if position is None:
        return df.select(*_rest(df, column), F.explode_outer(column).alias(value))
    out = df.select(*_rest(df, column), F.posexplode_outer(column).alias("_pos", value))
    return out.withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")


def flatten_map(df: DataFrame, column: str, key: str, value: str) -> DataFrame:
    return df.select(*_rest(df, column), F.explode(column).alias(key, value))


def flatten_map_outer(df: DataFrame, column: str, key: str, value: str) -> DataFrame:
    return df.select(*_rest(df, column), F.explode_outer(column).alias(key, value))
