"""How likely the side that bats second is to win, before every ball of its chase."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.plans.clean import info_col, is_wide_or_noball
from crease.plans.documents import DOC_ID
from crease.schemas import MATCH_KEY

# Keeps the weights moderate when few chases are known.
PENALTY = 0.01


def chase_balls(docs: DataFrame) -> DataFrame:
    """Every ball of every chase, with what was needed and left before it.

    A chase is the second innings of two, with a target in runs and overs, of a
    match that has a winner. Wides and no-balls use up no ball.
    """
    chase, winner = F.get("innings", F.lit(1)), info_col().getField("outcome").getField("winner")
    target = chase.getField("target")
    # An over may lack its deliveries; it then has no ball.
    bowled = F.flatten(F.transform(F.coalesce(chase.getField("overs"), F.array()), lambda o: F.transform(
        F.coalesce(o.getField("deliveries"), F.array()), lambda d, i: F.struct(
            (o.getField("over") + 1).alias("over"), (i + 1).alias("ball_no"),
            F.coalesce(d.getField("runs").getField("total"), F.lit(0)).alias("runs"),
            (~is_wide_or_noball(d.getField("extras"))).cast("int").alias("legal"),
            F.coalesce(F.array_size(d.getField("wickets")), F.lit(0)).alias("wickets")))))
    balls = docs.where(
        (F.array_size("innings") == 2) & winner.isNotNull()
        & target.getField("runs").isNotNull() & target.getField("overs").isNotNull()
    ).select(
        *MATCH_KEY, *DOC_ID, (chase.getField("team") == winner).alias("chase_won"),
        target.getField("runs").alias("target"),
        (target.getField("overs") * info_col().getField("balls_per_over")).alias("length"),
        F.posexplode(bowled).alias("place", "ball"),
    )
    before = Window.partitionBy(*DOC_ID).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(field: str):
        return F.coalesce(F.sum(f"ball.{field}").over(before), F.lit(0))

    return balls.select(
        *MATCH_KEY, "ball.over", "ball.ball_no",
        (F.col("target") - so_far("runs")).cast("int").alias("runs_needed"),
        (F.col("length") - so_far("legal")).cast("int").alias("balls_left"),
        so_far("wickets").cast("int").alias("wickets_lost"),
        "chase_won",
    )


def with_win_probability(balls: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``win_probability``, by a logistic regression over the ``known`` balls.

    The runs still to come are a sum over the balls left, so their spread grows
    with the square root of these: the distance to the target is measured in it.
    If the known chases all ended alike, every ball gets their smoothed share.
    """
    won = F.col("chase_won").cast("double")
    wins, n = known.agg(F.coalesce(F.sum(won), F.lit(0.0)), F.count(won)).first()
    if wins in (0, n):
        return balls.withColumn("win_probability", F.lit((wins + 1) / (n + 2)))
    left = F.greatest(F.coalesce("balls_left", F.lit(0)), F.lit(0))
    wickets_left = F.greatest(10 - F.col("wickets_lost"), F.lit(0))
    features = {
        "_reach": F.sqrt(left),
        "_need": F.col("runs_needed") / F.sqrt(left + 1),
        "_wickets": F.col("wickets_lost").cast("double"),
        "_need_a_wicket": F.col("runs_needed") / (wickets_left + 1),
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    model = LogisticRegression(
        featuresCol="_features", labelCol="_won", probabilityCol="_chances", regParam=PENALTY
    ).fit(assembler.transform(known.where(won.isNotNull()).withColumns({**features, "_won": won})))
    return model.transform(assembler.transform(balls.withColumns(features))).select(
        *balls.columns, F.get(vector_to_array("_chances"), F.lit(1)).alias("win_probability")
    )
