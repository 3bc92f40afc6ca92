"""What a resent revision of a match changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.plans.clean import _innings_balls, _sum_over, info_col, team_slot
from crease.plans.documents import typed_documents
from crease.schemas import MATCH_KEY


def _side(team: Column) -> tuple[Column, Column]:
    """Runs and wickets over all innings of one side."""
    own = F.filter(F.coalesce("innings", F.array()), lambda inn: inn.getField("team") == team)
    balls = F.flatten(F.transform(own, _innings_balls))
    return (_sum_over(balls, lambda d: d.getField("runs").getField("total")),
            _sum_over(balls, lambda d: F.array_size(d.getField("wickets"))))


def revision_changes(raw: DataFrame) -> DataFrame:
    """One row per field in which a version of a match differs from the next lower revision.

    A revision that was sent more than once counts as first landed. Only the
    compared fields of a document are shuffled, not its balls.
    """
    runs_a, wickets_a = _side(team_slot(0))
    runs_b, wickets_b = _side(team_slot(1))
    fields = {
        "event_date": F.col("first_date"), "team_a": team_slot(0), "team_b": team_slot(1),
        "venue": info_col().getField("venue"), "city": info_col().getField("city"),
        "winner": info_col().getField("outcome").getField("winner"),
        "runs_a": runs_a, "runs_b": runs_b, "wickets_a": wickets_a, "wickets_b": wickets_b,
    }
    # The date as written, which the typed document turns into a date.
    first_date = F.try_variant_get("info", "$.dates[0]", "string").alias("first_date")
    complete = [F.col(c).isNotNull() for c in [*MATCH_KEY, "revision"]]
    docs = typed_documents(raw, first_date).where(complete[0] & complete[1] & complete[2] & complete[3])
    landed = F.struct("stg_modified_ts", "stg_file_name", "stg_file_row_number")
    versions = docs.select(
        *MATCH_KEY, "revision", landed.alias("landed"),
        F.array(*[F.struct(F.lit(n).alias("field"), v.cast("string").alias("value")) for n, v in fields.items()])
        .alias("fields"),
    ).groupBy(*MATCH_KEY, "revision").agg(F.min_by("fields", "landed").alias("new"))
    order = Window.partitionBy(*MATCH_KEY).orderBy("revision")
    pairs = versions.select(
        *MATCH_KEY, F.lag("revision").over(order).alias("old_revision"), F.col("revision").alias("new_revision"),
        F.lag("new").over(order).alias("old"), "new",
    ).where("old_revision is not null")
    return pairs.select(
        *MATCH_KEY, "old_revision", "new_revision", F.explode(F.arrays_zip("old", "new")).alias("f"),
    ).where(~F.col("f.old.value").eqNullSafe(F.col("f.new.value"))).select(
        *MATCH_KEY, "old_revision", "new_revision", F.col("f.new.field").alias("field"),
        F.col("f.old.value").alias("old_value"), F.col("f.new.value").alias("new_value"))
