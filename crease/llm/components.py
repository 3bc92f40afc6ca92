"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.config import checkpoint_root
from crease.llm.skew import join_hot


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node of each node's component, for edges ``(a, b)``.

    Returns ``(node, component)``. Every round joins each node's neighbours to
    the least of them, first the larger ones, then the smaller ones, until all
    edges lead to the least node of their component. The number of rounds grows
    with the logarithm of the longest path. A node with many edges gets its
    least neighbour by a partial aggregate and hands it on by broadcast, so its
    edges never meet in one task. Each round is written to the session's
    checkpoint folder. Edges from a node to itself keep it in the result; edges
    with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a is not null and b is not null")
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = state
        both = now.union(now.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("n"))
        larger = join_hot(both, least, "u", "n", "v").where("v >= u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        smaller = join_hot(larger, least, "u", "n", "v")
        now = (
            smaller.select(F.col("v").alias("a"), F.col("m").alias("b"))
            .union(least.select("u", "m"))
            .distinct()
            .checkpoint()
        )
