"""Mix sources by temperature: raise small sources, without losing any document.

Each source's share of tokens is raised to an exponent between 0 (equal shares)
and 1 (shares as they are), found by bisection so that the mixture has a wanted
entropy, or repeats no document more often than allowed. The weights are then
met in whole epochs and a part of one more: documents lie in blocks, each epoch
takes the blocks in an order of its own, and the last one stops at the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.config import checkpoint_root
from crease.operators.joins import broadcast_if_small

BLOCK_TOKENS = 1_000_000
ENTROPY = 0.95
# How often a source may be repeated for each time that the least repeated one is read.
MOST_REPEATS = 4.0
# Exponents tried in one pass over the sources, and passes.
SECTIONS, PASSES = 16, 6


def estimated_tokens(text: Column) -> Column:
    """A token for every four UTF-8 bytes, at least one; null counts as empty."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)).cast("long")


def mixing_exponent(totals: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The largest exponent from 0 to 1 that gives the wanted entropy, or the least within ``max_repeats``.

    ``totals`` has the ``tokens`` of each source. ``entropy`` is a share of the
    most possible (all sources equal). ``max_repeats`` bounds how often the most
    used source is repeated when the least used one is read once. If both are
    given, the repeats have the last word; with neither, sources keep their shares.
    """
    total, sources = totals.agg(F.sum("tokens"), F.count("*")).first()
    if not total or sources < 2:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))

    def repeats(exponent: float) -> list[Column]:
        used = F.pow(share, F.lit(exponent - 1))
        return [F.max(used) / F.min(used)]

    def evenness(exponent: float) -> list[Column]:
        part = F.pow(share, F.lit(exponent))
        return [(F.log(F.sum(part)) - exponent * F.sum(part * F.log(share)) / F.sum(part)) / F.log(F.lit(float(sources)))]

    def bisect(measure, wanted: float) -> float:
        """Where a measure that falls with the exponent comes down to ``wanted``."""
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            tried = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
            found = totals.agg(*[m.alias(f"m{i}") for i, x in enumerate(tried) for m in measure(x)]).first()
            if found[-1] >= wanted:
                return high
            above = max((i for i, m in enumerate(found) if m >= wanted), default=0)
            low, high = tried[above], tried[above + 1]
        return low if measure is evenness else high

    if entropy is None:
        return 1.0 if max_repeats is None else bisect(repeats, max_repeats)
    exponent = bisect(evenness, entropy)
    return exponent if max_repeats is None else max(exponent, bisect(repeats, max_repeats))


def mix(
    docs: DataFrame,
    entropy: float | None = ENTROPY,
    max_repeats: float | None = None,
    budget: int | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """Repeat documents so that sources have tempered weights.

    Returns the input columns and, for each use of a document, ``n_tokens``,
    ``weight`` (of its source), ``epoch`` (uses of it before) and ``position``
    (0 to 1, where in training it comes). Input columns of these names are
    replaced. ``budget`` is the number of tokens of the mixture; by default just
    enough to read every document once or more, so none is lost. Each source
    meets its share of the budget to within one document. A null source is a
    source of its own.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("n_tokens", "weight", "epoch", "position").withColumn(
        "n_tokens", estimated_tokens(F.col("text")) if tokens is None else tokens
    )
    docs = docs.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")))
    totals = docs.groupBy("_source").agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    exponent = mixing_exponent(totals, entropy, max_repeats)
    weighed = totals.withColumn("_part", F.pow(F.col("tokens").cast("double"), F.lit(exponent)))
    parts, needed = weighed.agg(F.sum("_part"), F.max(F.col("tokens") / F.col("_part"))).first()
    size = float(budget) if budget is not None else (parts or 0.0) * (needed or 0.0)
    repeats = F.round(F.col("_part") / F.lit(parts or 1.0) * F.lit(size) / F.col("tokens"), 9)
    plan = weighed.select(
        "_source", (F.col("_part") / F.lit(parts or 1.0)).alias("weight"), repeats.alias("_repeats"),
        F.floor(repeats).cast("int").alias("_whole"),
        ((repeats - F.floor(repeats)) * F.col("tokens")).alias("_rest"),
        F.ceil(F.col("tokens") / BLOCK_TOKENS).alias("_blocks"),
    ).checkpoint()

    dealt = docs.join(broadcast_if_small(plan), "_source").withColumn(
        "_block", F.pmod(F.xxhash64(F.col(id_col)), F.col("_blocks"))
    )
    # Where the order of an epoch puts a block, from 0 to 1.
    def turn(epoch: Column) -> Column:
        return F.pmod(F.xxhash64("_source", "_block", epoch), F.lit(2**40)) / F.lit(float(2**40))

    before = Window.partitionBy("_source").orderBy(turn(F.col("_whole")), "_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = (
        dealt.groupBy("_source", "_block", "_whole", "_rest").agg(F.sum("n_tokens").alias("_size"))
        .select("_source", "_block", (F.col("_rest") - F.coalesce(F.sum("_size").over(before), F.lit(0))).alias("_left"))
        .checkpoint()
    )
    within = Window.partitionBy("_source", "_block").orderBy(F.xxhash64(F.col(id_col), F.lit(1)), id_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    used = dealt.join(broadcast_if_small(blocks), ["_source", "_block"]).withColumn(
        "_uses",
        F.col("_whole") + (F.coalesce(F.sum("n_tokens").over(within), F.lit(0)) + F.col("n_tokens") / 2 < F.col("_left")).cast("int"),
    )
    return (
        used.where("_uses > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_uses") - 1)))
        .withColumn("position", F.least(F.lit(1.0), (F.col("epoch") + turn(F.col("epoch"))) / F.col("_repeats")))
        .drop("_source", "_block", "_blocks", "_repeats", "_whole", "_rest", "_left", "_uses")
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every use of every document in a mixture of 95 % of the most possible entropy, or what comes nearest in four repeats."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix(docs.select("doc_id", "source", estimated_tokens(F.col("text")).alias("size")), tokens=F.col("size"),
               max_repeats=MOST_REPEATS).drop("size")
