"""Check newly landed matches as they arrive, and name the file behind each violation.

Each micro-batch is checked on its own: against the rules that a document must
keep by itself, and against the index of known matches for repeats. No earlier
match is read again. A batch writes a folder of its own, so a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.joins import broadcast_if_small
from crease.plans.clean import _innings_balls, _sum_over, info_col, team_slot
from crease.plans.documents import DOC_ID, typed_documents
from crease.sources import records as RC
from crease.streaming import refresh as RF

# Overs of a team, over all its innings, have two digits.
MOST_OVERS = 99


def document_violations() -> dict[str, Column]:
    """How often a typed document breaks each rule that concerns it alone."""
    info, innings = info_col(), F.coalesce("innings", F.array())
    players = info.getField("players")

    def count(inn: Column, broken) -> Column:
        return F.array_size(F.filter(_innings_balls(inn), broken)).cast("long")

    def nameless(inn: Column, d: Column) -> Column:
        missing = inn.getField("team").isNull()
        for role in ("batter", "bowler", "non_striker"):
            missing = missing | d.getField(role).isNull()
        return missing

    def stranger(inn: Column, d: Column) -> Column:
        own = F.element_at(players, inn.getField("team"))
        others = F.flatten(F.map_values(F.map_filter(players, lambda team, _: team != inn.getField("team"))))

        def listed(names: Column, role: str) -> Column:
            return F.coalesce(F.array_contains(names, d.getField(role)), F.lit(False))

        return ~nameless(inn, d) & ~(listed(own, "batter") & listed(own, "non_striker") & listed(others, "bowler"))

    def total(values) -> Column:
        return F.aggregate(F.transform(innings, values), F.lit(0).cast("long"), lambda a, n: a + n)

    def overs(team: Column) -> Column:
        bowled = F.transform(F.filter(innings, lambda inn: inn.getField("team") == team), lambda inn: F.array_size(
            F.array_distinct(F.transform(F.filter(
                F.coalesce(inn.getField("overs"), F.array()),
                lambda o: F.coalesce(F.array_size(o.getField("deliveries")), F.lit(0)) > 0), lambda o: o.getField("over")))))
        return F.aggregate(bowled, F.lit(0), lambda a, n: a + n)

    def runs(slot: int) -> Column:
        own = F.filter(innings, lambda inn: inn.getField("team") == team_slot(slot))
        return _sum_over(F.flatten(F.transform(own, _innings_balls)), lambda d: d.getField("runs").getField("total"))

    batted = F.array_distinct(F.filter(F.transform(innings, lambda inn: inn.getField("team")), lambda t: t.isNotNull()))
    outcome, lead = info.getField("outcome"), F.abs(runs(0) - runs(1))
    wrong = outcome.getField("method").isNull() & (
        F.coalesce(outcome.getField("by").getField("runs") != lead, F.lit(False))
        | (F.coalesce(outcome.getField("result") == "tie", F.lit(False)) & (lead != 0)))
    return {
        "missing_value": total(lambda inn: count(inn, lambda d: nameless(inn, d))),
        "unknown_player": total(lambda inn: count(inn, lambda d: stranger(inn, d))),
        "too_wide": F.array_size(F.filter(batted, lambda team: overs(team) > MOST_OVERS)).cast("long"),
        "wrong_result": F.when(wrong, 1).otherwise(0).cast("long"),
    }


def check_batch(spark: SparkSession, lay: RF.Layout, batch: DataFrame, batch_id: int) -> None:
    """Write the violations of one micro-batch of raw records; ``lay`` must be a folder of its own."""
    docs = typed_documents(batch.where("reason is null").select(*RC.RAW_COLUMNS)).persist()
    # The record that landed first is the match; all others, and one that proves to be later, repeat it.
    firsts, later = RF.choose_versions(spark, lay, docs, batch_id, "landing", 0)
    firsts = broadcast_if_small(firsts)
    repeats = docs.join(firsts, DOC_ID, "left_anti").where(RF.COMPLETE_KEY).select(*DOC_ID).unionByName(later.select(*DOC_ID))
    rules = F.filter(F.array(*[F.struct(F.lit(rule).alias("rule"), n.alias("violations"))
                               for rule, n in document_violations().items()]), lambda r: r["violations"] > 0)
    found = docs.select(*DOC_ID, F.explode(rules).alias("r")).select(*DOC_ID, "r.*").unionByName(
        repeats.select(*DOC_ID, F.lit("repeated_match").alias("rule"), F.lit(1).cast("long").alias("violations")))
    RF.write_batch(found, lay, "violations", batch_id)
    RF.index_matches(docs.join(firsts, DOC_ID).where(RF.COMPLETE_KEY).withColumn("version", F.lit(batch_id)), lay, batch_id, batch_id + 1)
    RF.finish_batch(spark, lay, batch_id)
    docs.unpersist()


def run_once(spark: SparkSession, files: DataFrame, lay: RF.Layout) -> None:
    """Check everything landed so far and stop."""
    RF.start_ingest(spark, files, lay).awaitTermination()
    RF.start_refresh(spark, lay, process=check_batch).awaitTermination()


def violations(spark: SparkSession, lay: RF.Layout) -> DataFrame:
    """One row per record and rule that it breaks, with the number of cases."""
    return RF.table(spark, lay, "violations").select(
        F.col("stg_file_name").alias("file_path"), F.col("stg_file_row_number").cast("int").alias("record_no"),
        "rule", "violations")
