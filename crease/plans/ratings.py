"""Ratings of batters and bowlers in runs a ball, allowing for whom they faced.

Runs off a ball are taken as a level of the format, plus an effect of the batter
and one of the bowler, by least squares with a penalty on the effects. Balls
are first summed up for each pair of batter and bowler. The equations, one for each player
and level, are then solved by conjugate gradients: every step is one join and
one aggregation over the pairs, so no task holds a whole format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.config import stored
from crease.operators.joins import broadcast_if_small
from crease.plans.clean import _has_kind, balls

# Balls' worth of average results that each player is credited with.
PENALTY = 100.0
# Length of the error vector of the equations at which the solution counts as exact.
# A rating is then wrong by no more than about as much.
EXACT = 1e-6
MOST_STEPS = 1000
FORMAT = ["match_type", "gender"]


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Whether rows agree in the columns, nulls included."""
    first, *rest = [left[c].eqNullSafe(right[c]) for c in columns]
    for one in rest:
        first &= one
    return first


def faced(docs: DataFrame) -> DataFrame:
    """Balls and runs of every batter against every bowler, without wides and balls that lack a name."""
    return balls(docs, FORMAT).where(
        ~_has_kind(F.col("d.extras"), "wides") & F.col("d.batter").isNotNull() & F.col("d.bowler").isNotNull()
    ).groupBy(*FORMAT, F.col("d.batter").alias("batter"), F.col("d.bowler").alias("bowler")).agg(
        F.count("*").alias("balls"), F.sum(F.coalesce("d.runs.batter", F.lit(0))).alias("runs"))


def _equations(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The unknowns with their balls and runs, and how many balls link each two of them.

    The level of a format is an unknown like its players, and linked with all of them.
    """
    part = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), player.alias("player")) for role, player in (
        ("batter", F.col("batter")), ("bowler", F.col("bowler")), ("level", F.lit(None).cast("string")))])).alias("u")
    unknowns = stored(pairs.select(*FORMAT, "balls", "runs", part).groupBy(*FORMAT, "u.role", "u.player").agg(
        F.sum("balls").alias("balls"), F.sum("runs").alias("runs")).withColumn("id", F.monotonically_increasing_id()),
        "rating-unknowns")

    def numbered(df: DataFrame, role: str) -> DataFrame:
        own = unknowns.where(F.col("role") == role).select(*FORMAT, F.col("player").alias(role), F.col("id").alias(f"{role}_id"))
        on = FORMAT if role == "level" else [*FORMAT, role]
        return df.join(broadcast_if_small(own), _same(df, own, on)).select(df["*"], f"{role}_id")

    met = numbered(numbered(pairs, "batter"), "bowler").select("batter_id", "bowler_id", "balls")
    level = numbered(unknowns.where("role != 'level'"), "level").select("id", "level_id", "balls")
    one_way = met.toDF("source", "id", "balls").unionByName(level.toDF("source", "id", "balls"))
    both_ways = one_way.unionByName(one_way.select(F.col("id").alias("source"), F.col("source").alias("id"), "balls"))
    return unknowns, stored(both_ways, "rating-links")


def _solve(unknowns: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` and ``value`` of every unknown.

    Each step stores the state of all unknowns: ``value``, the ``error`` left in
    its equation, the ``way`` it moves, and ``change``, what that does to the equation.
    """
    weight = F.col("balls") + F.when(F.col("role") == "level", 0.0).otherwise(PENALTY)
    state = unknowns.select("id", weight.alias("weight"), F.lit(0.0).alias("value"), F.col("runs").cast("double").alias("error"),
                            (F.col("runs") / weight).alias("way"))
    for _ in range(MOST_STEPS):
        ways = state.select(F.col("id").alias("source"), "way")
        passed = links.join(broadcast_if_small(ways), "source").select("id", (F.col("balls") * F.col("way")).alias("change"))
        own = state.withColumn("change", F.col("weight") * F.col("way"))
        state = stored(own.unionByName(passed, allowMissingColumns=True).groupBy("id").agg(
            *[F.sum(c).alias(c) for c in own.columns if c != "id"]), "rating-step")
        left, bend, before, mixed, after = (x or 0.0 for x in state.agg(*[F.sum(F.expr(e)) for e in (
            "error * error", "way * change", "error * error / weight", "error * change / weight",
            "change * change / weight")]).first())
        if left <= EXACT ** 2:
            return state.select("id", "value")
        far = before / bend
        turn = max(0.0, before - 2 * far * mixed + far * far * after) / before
        error = F.col("error") - far * F.col("change")
        state = state.select("id", "weight", (F.col("value") + far * F.col("way")).alias("value"), error.alias("error"),
                             (error / F.col("weight") + turn * F.col("way")).alias("way"))
    raise ArithmeticError(f"ratings are not exact after {MOST_STEPS} steps")


def player_ratings(docs: DataFrame) -> DataFrame:
    """Runs a ball expected of each batter and bowler against an average opponent, for each format and gender.

    Names count as written. Who bats and bowls has a row for each role.
    """
    unknowns, links = _equations(stored(faced(docs), "rating-pairs"))
    solved = unknowns.join(_solve(unknowns, links), "id")
    players = solved.where("role != 'level'")
    levels = solved.where("role = 'level'").select(*FORMAT, F.col("value").alias("level"))
    return players.join(broadcast_if_small(levels), _same(players, levels, FORMAT)).select(
        *[players[c] for c in (*FORMAT, "role", "player", "balls")], (F.col("level") + F.col("value")).alias("rating"))
