"""Joins and groups in which a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more rows than this are looked up by broadcast. There are at most
# as many of them as there are thousands of rows.
HOT_ROWS = 1000


def join_hot(rows: DataFrame, table: DataFrame, key: str, count_col: str, spread: str) -> DataFrame:
    """Inner join of ``rows`` to ``table``, which has one row for each value of ``key``.

    ``count_col`` of the table says how many of the rows have the key. Frequent
    keys are broadcast; rows that found theirs are dealt out by the column
    ``spread``, the others by their key, so no task gets all rows of one key.
    Returns the columns of both; rows with a null key are dropped.
    """
    values = F.struct(*[c for c in table.columns if c != key])
    frequent, zero = F.col(count_col) > HOT_ROWS, F.lit(0).cast("long")
    hot = table.where(frequent).select(F.col(key).alias("_hot_key"), values.alias("_hot"))
    rest = table.where(~frequent).select(F.col(key).alias("_key"), zero.alias("_deal"), values.alias("_rest"))
    found = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left").withColumn(
        "_place", F.when(F.col("_hot_key").isNull(), zero).otherwise(F.xxhash64(spread).bitwiseOR(zero + 1)))
    joined = found.join(rest, (F.col(key) == F.col("_key")) & (F.col("_place") == F.col("_deal")), "left")
    both = joined.withColumn("_found", F.coalesce("_hot", "_rest")).where("_found is not null")
    return both.select(*rows.columns, "_found.*")


def in_blocks(rows: DataFrame, keys: list[str], node: str, most: int) -> DataFrame:
    """Deal the rows of each group into blocks of about ``most``, and pair the blocks with each other.

    A row appears once for each pair ``(low, high)`` that its ``block`` is part
    of, the pair with itself included; so any two rows of a group meet in
    exactly one pair. Only groups with more than one block are broadcast. Keys must not be null.
    """
    large = (
        rows.groupBy(*keys).count().where(F.col("count") > most)
        .select(*[F.col(k).alias(f"_{k}") for k in keys], F.ceil(F.col("count") / most).cast("int").alias("_blocks"))
    )
    same = F.lit(True)
    for k in keys:
        same = same & (F.col(k) == F.col(f"_{k}"))
    blocks = F.coalesce("_blocks", F.lit(1))
    return (
        rows.join(F.broadcast(large), same, "left")
        .withColumn("block", F.pmod(F.xxhash64(node), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(*rows.columns, "block", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"))
    )
