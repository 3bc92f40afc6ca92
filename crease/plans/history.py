"""Every version of a match with the time in which it counted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.plans.clean import _innings_balls, _sum_over, info_col, team_slot
from crease.plans.documents import order_key, winning_documents
from crease.schemas import MATCH_KEY


def match_history(docs: DataFrame) -> DataFrame:
    """One row per document that was ever its match's current version.

    A version is valid from its landing until a better one lands. Documents with
    an incomplete key or without a revision have no history. Only a few values
    of each document are shuffled.
    """
    def runs(slot: int):
        own = F.filter(F.coalesce("innings", F.array()), lambda inn: inn.getField("team") == team_slot(slot))
        return _sum_over(F.flatten(F.transform(own, _innings_balls)), lambda d: d.getField("runs").getField("total"))

    complete = " and ".join(f"{c} is not null" for c in [*MATCH_KEY, "revision"])
    versions = docs.where(complete).select(
        *MATCH_KEY, F.col("stg_modified_ts").alias("valid_from"), "revision", "stg_file_name",
        info_col().getField("outcome").getField("winner").alias("winner"),
        runs(0).alias("runs_a"), runs(1).alias("runs_b"), order_key("revision").alias("_order"))
    landing = Window.partitionBy(*MATCH_KEY).orderBy("valid_from")
    # Of documents that land at the same moment, only the best was ever current.
    so_far = landing.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    current = versions.withColumn("_best", F.min("_order").over(so_far)).where("_order = _best")
    return current.select(
        *MATCH_KEY, "valid_from", F.lead("valid_from").over(landing).alias("valid_to"),
        "revision", "stg_file_name", "winner", "runs_a", "runs_b")


def documents_as_of(docs: DataFrame, moment: dt.datetime) -> DataFrame:
    """The documents that counted at a past moment; every table can be built from them as it was then."""
    return winning_documents(docs.where(F.col("stg_modified_ts") <= F.lit(moment)))
