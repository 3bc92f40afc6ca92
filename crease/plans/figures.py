"""Figures of single matches, stored once and summed up into dashboard reports.

A match's figures are computed when it is loaded. The reports are sums and
maxima of stored figures, so they follow new matches, and revisions that replace
old ones, without reading a ball twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.plans.clean import _has_kind, balls, info_col, innings_figures
from crease.plans.reports import charged_runs, credited_wickets

# Measures of which the dashboard shows the greatest; all others are summed.
GREATEST = ("highest_total", "highest_score")


def _measures(rows: DataFrame, report: str, name: str, measures: list[str]) -> DataFrame:
    """One row for each measure of each named row."""
    return rows.where(F.col(name).isNotNull()).select(
        "match_id", F.lit(report).alias("report"), F.col(name).alias("name"), "match_type",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.coalesce(F.col(m), F.lit(0)).cast("long").alias("value"))
                            for m in measures])).alias("m"),
    ).select("match_id", "report", "name", "match_type", "m.*")


def match_figures(docs: DataFrame) -> DataFrame:
    """What each match adds to the team, venue, batter and bowler reports (``docs`` carry ``match_id``)."""
    outcome = info_col().getField("outcome")
    teams = docs.select(
        "match_id", "match_type", outcome.getField("winner").alias("winner"), F.lit(1).alias("matches"),
        F.explode(F.array_distinct(info_col().getField("teams"))).alias("team"),
    ).withColumn("won", (F.col("winner") == F.col("team")).cast("int"))
    totals = F.transform(F.coalesce("innings", F.array()), lambda inn: innings_figures(inn)["runs"])
    venues = docs.select("match_id", "match_type", info_col().getField("venue").alias("venue"),
                         F.lit(1).alias("matches"), F.array_max(totals).alias("highest_total"))
    bowled = balls(docs, ["match_id", "match_type"])
    match = ["match_id", "match_type"]
    batters = bowled.groupBy(*match, "innings_no", F.col("d.batter").alias("batter")).agg(
        F.sum("d.runs.batter").alias("score"), F.count_if(~_has_kind(F.col("d.extras"), "wides")).alias("faced"),
    ).groupBy(*match, "batter").agg(
        F.sum("score").alias("runs"), F.sum("faced").alias("balls_faced"), F.max("score").alias("highest_score"))
    bowlers = bowled.groupBy(*match, F.col("d.bowler").alias("bowler")).agg(
        F.sum(charged_runs(F.col("d"))).alias("runs_conceded"), F.sum(credited_wickets(F.col("d"))).alias("wickets"))
    return reduce(DataFrame.unionByName, [
        _measures(teams, "team", "team", ["matches", "won"]),
        _measures(venues, "venue", "venue", ["matches", "highest_total"]),
        _measures(batters, "batter", "batter", ["runs", "balls_faced", "highest_score"]),
        _measures(bowlers, "bowler", "bowler", ["runs_conceded", "wickets"]),
    ])


def dashboard(figures: DataFrame) -> DataFrame:
    """One row for each report, name, format and measure."""
    value: Column = F.when(F.col("measure").isin(*GREATEST), F.max("value")).otherwise(F.sum("value"))
    return figures.groupBy("report", "name", "match_type", "measure").agg(value.alias("value"))
