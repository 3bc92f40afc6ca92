"""Deal records into shards of nearly equal size by ranges of a key.

Splitters come from a sample in which a record's chance grows with its size, so
ranges between them hold about as many bytes each. Exact sizes then say where
the shards end, and a range that is too full for one shard is divided there.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.config import checkpoint_root
from crease.llm.sampling import chance

SHARDS = 40
# Ranges for each shard at least, and sampled keys for each range.
RANGES_PER_SHARD, SAMPLES_PER_RANGE = 4, 16


def shard(
    records: DataFrame,
    n_shards: int = SHARDS,
    size_col: str = "size",
    id_col: str = "doc_id",
    group: Column | None = None,
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    Shards have nearly equal sums of ``size_col``: they differ from the mean by
    less than the largest record. Records whose ``group`` is equal follow each
    other, so they share a shard unless it ends among them; a group larger than
    a shard is divided. Null sizes count as 0. Input columns named ``shard`` or
    ``slot`` are replaced. ``records`` is read several times and should be stored.
    """
    spark = records.sparkSession
    checkpoint_root(spark)
    # The key: 29 bits of the group, then 24 of the record, exact as a double.
    own = F.xxhash64(F.col(id_col), F.lit(7))
    key = F.pmod(F.xxhash64(own if group is None else group), F.lit(2**29)) * 2**24 + F.pmod(own, F.lit(2**24))
    keyed = records.drop("shard", "slot").withColumn("_key", key.cast("double")).withColumn(
        "_size", F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    )

    n_ranges = max(RANGES_PER_SHARD * n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    whole = keyed.agg(F.sum(F.col("_size") + 1)).first()[0] or 1
    share = (F.col("_size") + 1) * (n_ranges * SAMPLES_PER_RANGE / whole)
    sample = sorted(r[0] for r in keyed.where(chance(id_col, 11) < share).select("_key").collect())
    cuts = sorted({sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)} if sample else {0.0})
    ranged = Bucketizer(
        splits=[float("-inf"), *cuts, float("inf")], inputCol="_key", outputCol="_range"
    ).transform(keyed)

    order = Window.partitionBy("_range").orderBy("_key", id_col)
    placed = ranged.select(
        "*", F.row_number().over(order).alias("_row"),
        F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_end"),
    ).checkpoint()
    sizes = {r[0]: r[1] for r in placed.groupBy("_range").agg(F.max("_end")).collect()}
    total, starts = 0, []
    for name in sorted(sizes):
        starts.append((name, total))
        total += sizes[name]
    # As many rows as ranges, a number that is set above.
    before = F.broadcast(spark.createDataFrame(starts, "_range double, _start long"))
    middle = F.col("_start") + F.col("_end") - F.col("_size") / 2
    sharded = placed.join(before, "_range").withColumn(
        "shard", F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / max(total, 1))).cast("int")
    )
    runs = sharded.groupBy("_range", "shard").agg(F.min("_row"), F.count("*")).collect()
    filled, slots = dict.fromkeys(range(n_shards), 0), []
    for name, at, first, rows in sorted(runs):
        slots.append((name, at, filled[at] - first))
        filled[at] += rows
    moved = F.broadcast(spark.createDataFrame(slots, "_range double, shard int, _move long"))
    return (
        sharded.join(moved, ["_range", "shard"])
        .withColumn("slot", F.col("_row") + F.col("_move"))
        .drop("_key", "_size", "_range", "_row", "_end", "_start", "_move")
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its place in one of 40 shards of nearly equal size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    checkpoint_root(spark)
    return shard(docs.checkpoint(), group=F.col("text_hash")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
