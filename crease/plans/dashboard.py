"""The dashboard's reports, answered from a stored warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease import schemas as SC
from crease.operators.checks import integrity_report
from crease.plans import reports as R
from crease.plans.warehouse import Warehouse, star_tables

# Each report with the column whose sum is its control total.
REPORTS = {
    "team_results": (R.team_results, "matches"),
    "toss_impact": (R.toss_impact, "matches"),
    "venue_scoring": (R.venue_scoring, "matches"),
    "batter_stats": (R.batter_stats, "runs"),
    "bowler_stats": (R.bowler_stats, "wickets"),
    "top_run_scorers": (R.top_run_scorers, "runs"),
    "over_run_rates": (R.over_run_rates, "innings"),
    "extras_by_kind": (R.extras_by_kind, "runs"),
    "dismissal_kinds": (R.dismissal_kinds, "dismissals"),
    "head_to_head": (R.head_to_head, "matches"),
    "season_summary": (R.season_summary, "runs"),
    "player_of_match_awards": (R.player_of_match_awards, "awards"),
    "official_appearances": (R.official_appearances, "matches"),
}


def build_dashboard(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Write every report as a table of ``wh``, in place of its last version.

    The warehouse must hold a star (``star_build``); no landed file is read.
    Its keys, references and null rules are checked first, and the counts of
    violations are written beside the reports as ``integrity_report``. Returns
    each report's number of rows and control total.
    """
    wh.write(integrity_report(star_tables(spark, wh), SC.NOT_NULL, SC.PRIMARY_KEYS, SC.FOREIGN_KEYS, SC.WIDTHS,
                              SC.TEXT_WIDTH_COLUMNS), "integrity_report")
    docs = wh.read(spark, "match_documents")
    totals = []
    for name, (report, control) in REPORTS.items():
        wh.write(report(docs), name)
        totals.append(wh.read(spark, name).agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count"),
            F.coalesce(F.sum(control), F.lit(0)).cast("long").alias("control_total")))
    return reduce(DataFrame.unionByName, totals)
