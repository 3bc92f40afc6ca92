"""Surrogate keys of dimensions.

Ids must be reproducible: the same input gives the same ids whatever the
partitioning or the number of retries, so ``monotonically_increasing_id`` is
out. Keys are dealt into buckets, numbered inside each bucket in key order, and
shifted by the sizes of the buckets before it, so no single task sorts them
all. Two forms:

- ``ordered_ids``: 1, 2, 3, ... in the order of the natural key. A bucket holds
  the keys that start with the same characters.
- ``dense_ids``: unique, dense ids for dimensions that grow with the data. A
  bucket holds the keys with the same hash, so that buckets are equally full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Part of the numbering: another count gives other ids. It bounds how many tasks
# can number one dimension.
BUCKETS = 1024
# Characters that keys of an ordered bucket have in common.
PREFIX = 2


def _bucketed_ids(keys_df: DataFrame, keys: list[str], id_col: str, start: int | Column, bucket: Column) -> DataFrame:
    order = [F.col(k).asc_nulls_last() for k in keys]
    ranked = keys_df.select(*keys, bucket.alias("_bucket")).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    )
    # One row per bucket, so this window and the broadcast below are bounded by
    # the number of hashes or of first characters, not by the data.
    sizes = ranked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return ranked.join(F.broadcast(offsets), "_bucket").select(
        (start_col + F.col("_offset") + F.col("_rank")).cast("long").alias(id_col), *keys
    )


def ordered_ids(keys_df: DataFrame, key: str, id_col: str, start: int = 0) -> DataFrame:
    """Number distinct strings from ``start + 1`` in code-point order; nulls are left out."""
    return _bucketed_ids(keys_df, [key], id_col, start, F.substring(key, 1, PREFIX))


def dense_ids(keys_df: DataFrame, keys: list[str], id_col: str, start: int | Column = 0) -> DataFrame:
    """Give distinct keys the ids ``start + 1 .. start + n``, deterministically and in parallel.

    Ids depend on the keys alone, not on the session's settings or the cluster.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(BUCKETS)).cast("int")
    return _bucketed_ids(keys_df, keys, id_col, start, bucket)
