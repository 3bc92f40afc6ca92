"""Analytical reports over the winning documents.

Match-level figures come from the document itself (one row per match, no
shuffle); player and team figures explode balls and aggregate, which Spark
runs as a partial aggregate before the shuffle, so a heavy key (a team in a
tenth of all matches) is combined inside each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.plans.clean import (
    info_col,
    _innings_balls,
    _sum_over,
    balls,
    event_date,
    innings_figures,
    is_wide_or_noball,
    other_team,
    team_slot,
)
from crease.schemas import MATCH_KEY

DOC = ["stg_file_name", "stg_file_row_number"]


def _count(pred: Column) -> Column:
    return F.count_if(F.coalesce(pred, F.lit(False))).cast("long")


def team_results(docs: DataFrame) -> DataFrame:
    """Matches, wins, losses, ties, no results and draws per team and format."""
    outcome = info_col().getField("outcome")
    df = docs.select(
        "match_type", outcome.getField("winner").alias("winner"), outcome.getField("result").alias("result"),
        F.explode(F.array(team_slot(0), team_slot(1))).alias("team"),
    ).where(F.col("team").isNotNull())
    return df.groupBy("team", "match_type").agg(
        F.count(F.lit(1)).alias("matches"),
        _count(F.col("winner") == F.col("team")).alias("won"),
        _count(F.col("winner").isNotNull() & (F.col("winner") != F.col("team"))).alias("lost"),
        _count(F.col("result") == "tie").alias("tied"),
        _count(F.col("result") == "no result").alias("no_result"),
        _count(F.col("result") == "draw").alias("drawn"),
    )


def toss_impact(docs: DataFrame) -> DataFrame:
    """How often the toss winner also wins, by format and toss decision."""
    toss, outcome = info_col().getField("toss"), info_col().getField("outcome")
    df = docs.where(
        toss.getField("winner").isNotNull() & outcome.getField("winner").isNotNull()
    ).select(
        "match_type",
        F.lower(toss.getField("decision")).alias("decision"),
        (toss.getField("winner") == outcome.getField("winner")).alias("same"),
    )
    return df.groupBy("match_type", "decision").agg(
        F.count(F.lit(1)).alias("matches"), _count(F.col("same")).alias("toss_winner_won")
    ).withColumn("win_share", F.col("toss_winner_won") / F.col("matches"))


def venue_scoring(docs: DataFrame) -> DataFrame:
    """Average first-innings total and match count per venue and format."""
    first = F.get(F.col("innings"), 0)
    df = docs.where(F.coalesce(F.array_size("innings"), F.lit(0)) > 0).select(
        info_col().getField("venue").alias("venue"), "match_type", innings_figures(first)["runs"].alias("r1"))
    return df.groupBy("venue", "match_type").agg(
        F.count(F.lit(1)).alias("matches"), F.avg("r1").cast("double").alias("first_innings_avg"))


def _ball_rows(docs: DataFrame) -> DataFrame:
    return balls(docs, [*MATCH_KEY, "info", *DOC])


def _batting_event(name: Column, appear: int, faced_any: Column, faced: Column, runs: Column, out: int) -> Column:
    return F.struct(
        name.alias("name"), F.lit(appear).alias("appear"), faced_any.cast("long").alias("faced_any"),
        faced.cast("long").alias("faced"), runs.cast("long").alias("runs"), F.lit(out).cast("long").alias("out"),
    )


def batter_stats(docs: DataFrame) -> DataFrame:
    """Career batting figures per player and format.

    Each ball is read once and turned into events (the batter facing it, the
    non-striker at the crease, each player dismissed); events are summed per
    player and innings, then per player and format, both with partial
    aggregation before the shuffle.
    """
    d = F.col("d")
    wide = F.coalesce(F.map_contains_key(d.getField("extras"), F.lit("wides")), F.lit(False))
    r = F.coalesce(d.getField("runs").getField("batter"), F.lit(0))
    zero = F.lit(0)
    events = F.concat(
        F.array(
            _batting_event(d.getField("batter"), 1, F.lit(1), F.when(wide, 0).otherwise(1), r, 0),
            _batting_event(d.getField("non_striker"), 1, zero, zero, zero, 0),
        ),
        F.transform(F.coalesce(d.getField("wickets"), F.array()),
                    lambda w: _batting_event(w.getField("player_out"), 0, zero, zero, zero, 1)),
    )
    e = _ball_rows(docs).select("match_type", *DOC, "innings_no", r.alias("_r"), F.explode(events).alias("e")) \
        .where(F.col("e.name").isNotNull())
    per_innings = e.groupBy(F.col("e.name").alias("batter"), "match_type", *DOC, "innings_no").agg(
        F.max("e.appear").alias("appear"),
        F.sum("e.faced_any").alias("faced_any"),
        F.sum("e.faced").alias("faced"),
        F.sum("e.runs").alias("runs"),
        F.sum(F.when(F.col("e.faced_any") == 1, (F.col("_r") == 4).cast("long")).otherwise(0)).alias("fours"),
        F.sum(F.when(F.col("e.faced_any") == 1, (F.col("_r") == 6).cast("long")).otherwise(0)).alias("sixes"),
        F.sum("e.out").alias("out"),
    )
    career = per_innings.groupBy("batter", "match_type").agg(
        F.sum("appear").cast("long").alias("innings"),
        F.sum("faced_any").alias("_faced_any"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("faced").cast("long").alias("balls_faced"),
        F.sum("fours").cast("long").alias("fours"),
        F.sum("sixes").cast("long").alias("sixes"),
        F.sum("out").cast("long").alias("dismissals"),
    )
    return career.where(F.col("_faced_any") > 0).drop("_faced_any")


# Dismissal kinds not credited to the bowler.
NOT_BOWLER_WICKETS = ("run out", "retired hurt", "retired out", "obstructing the field")
# Extras not charged to the bowler.
NOT_BOWLER_EXTRAS = ("byes", "legbyes", "penalty")


def charged_runs(d: Column) -> Column:
    """Runs of a ball that count against its bowler."""
    free = sum((F.coalesce(F.try_element_at(d.getField("extras"), F.lit(k)), F.lit(0)) for k in NOT_BOWLER_EXTRAS), F.lit(0))
    return (F.coalesce(d.getField("runs").getField("total"), F.lit(0)) - free).cast("long")


def credited_wickets(d: Column) -> Column:
    """Wickets of a ball that count for its bowler."""
    return F.array_size(F.filter(
        F.coalesce(d.getField("wickets"), F.array()),
        lambda w: ~F.coalesce(w.getField("kind").isin(*NOT_BOWLER_WICKETS), F.lit(False)))).cast("long")


def bowler_stats(docs: DataFrame) -> DataFrame:
    """Career bowling figures per player and format."""
    b = _ball_rows(docs).select("match_type", F.col("d.bowler").alias("bowler"), "d")
    return b.where(F.col("bowler").isNotNull()).groupBy("bowler", "match_type").agg(
        _count(~is_wide_or_noball(F.col("d.extras"))).alias("legal_balls"),
        F.sum(charged_runs(F.col("d"))).alias("runs_conceded"),
        F.sum(credited_wickets(F.col("d"))).alias("wickets"),
    )


def run_totals(docs: DataFrame) -> DataFrame:
    return _ball_rows(docs).select("match_type", F.col("d.batter").alias("batter"), F.col("d.runs.batter").alias("r")) \
        .where(F.col("batter").isNotNull()).groupBy("batter", "match_type").agg(F.sum(F.col("r").cast("long")).alias("runs"))


def top_run_scorers(docs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest run scorers per format (ties broken by name).

    The rank filter lets Spark cut each format to ``n`` rows inside every
    task before the shuffle (a window group limit), so a format holding most
    players never sends them all to one task.
    """
    totals = run_totals(docs).withColumn("runs", F.coalesce("runs", F.lit(0)).cast("long"))
    w = Window.partitionBy("match_type").orderBy(F.col("runs").desc(), F.col("batter").asc())
    return totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n) \
        .select("match_type", "rank", "batter", "runs")


def over_run_rates(docs: DataFrame) -> DataFrame:
    """Average runs per over number, by format and innings position."""
    inn = docs.select("match_type", F.posexplode("innings").alias("_ip", "inn"))
    ov = inn.select("match_type", (F.col("_ip") + 1).cast("int").alias("innings_no"), F.explode("inn.overs").alias("o"))
    dl = F.coalesce(F.col("o.deliveries"), F.array())
    ov = ov.where(F.array_size(dl) > 0).select(
        "match_type", "innings_no", (F.col("o.over") + 1).cast("int").alias("over"),
        _sum_over(dl, lambda d: d.getField("runs").getField("total")).alias("r"),
    )
    return ov.groupBy("match_type", "innings_no", "over").agg(
        F.count(F.lit(1)).alias("innings"), F.avg("r").cast("double").alias("avg_runs"))


def extras_by_kind(docs: DataFrame) -> DataFrame:
    """Extras conceded per bowling team and kind."""
    b = _ball_rows(docs).select(other_team(F.col("country")).alias("bowling_team"), F.explode("d.extras").alias("kind", "v"))
    return b.groupBy("bowling_team", "kind").agg(
        F.count(F.lit(1)).alias("balls"), F.sum(F.col("v").cast("long")).alias("runs"))


def dismissal_kinds(docs: DataFrame) -> DataFrame:
    b = _ball_rows(docs).select("match_type", F.explode("d.wickets").alias("w"))
    return b.groupBy("match_type", F.col("w.kind").alias("kind")).agg(F.count(F.lit(1)).alias("dismissals"))


def head_to_head(docs: DataFrame) -> DataFrame:
    """Results between each pair of teams (team_1 the lesser name)."""
    a, b = team_slot(0), team_slot(1)
    winner = info_col().getField("outcome").getField("winner")
    df = docs.where(a.isNotNull() & b.isNotNull()).select(
        F.least(a, b).alias("team_1"), F.greatest(a, b).alias("team_2"), "match_type", winner.alias("winner"))
    return df.groupBy("team_1", "team_2", "match_type").agg(
        F.count(F.lit(1)).alias("matches"),
        _count(F.col("winner") == F.col("team_1")).alias("team_1_wins"),
        _count(F.col("winner") == F.col("team_2")).alias("team_2_wins"),
        _count(F.col("winner").isNull()).alias("others"),
    )


def season_summary(docs: DataFrame) -> DataFrame:
    """Matches, balls, runs and wickets per season, format and gender."""
    all_balls = F.flatten(F.transform(F.coalesce(F.col("innings"), F.array()), _innings_balls))
    df = docs.select(
        info_col().getField("season").alias("season"), "match_type", "gender",
        F.array_size(all_balls).cast("long").alias("b"),
        _sum_over(all_balls, lambda d: d.getField("runs").getField("total")).alias("r"),
        _sum_over(all_balls, lambda d: F.array_size(d.getField("wickets"))).alias("w"),
    )
    return df.groupBy("season", "match_type", "gender").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("b").alias("balls"), F.sum("r").alias("runs"), F.sum("w").alias("wickets"))


def player_of_match_awards(docs: DataFrame) -> DataFrame:
    df = docs.select(F.explode(info_col().getField("player_of_match")).alias("player_name"), "match_type")
    return df.where(F.col("player_name").isNotNull()).groupBy("player_name", "match_type").agg(
        F.count(F.lit(1)).alias("awards"))


OFFICIAL_LISTS = [("match_referees", "match_referee"), ("reserve_umpires", "reserve_umpire"),
                  ("tv_umpires", "tv_umpire"), ("umpires", "umpire")]


def _role_entries(names: Column, role: str) -> Column:
    return F.transform(F.coalesce(names, F.array().cast("array<string>")),
                       lambda n: F.struct(n.alias("official"), F.lit(role).alias("role")))


def official_appearances(docs: DataFrame) -> DataFrame:
    """Matches per official and role (a name listed twice in one match counts once)."""
    o = info_col().getField("officials")
    entries = F.flatten(F.array(*[_role_entries(o.getField(lst), role) for lst, role in OFFICIAL_LISTS]))
    df = docs.select(F.explode(F.array_distinct(entries)).alias("e")).select("e.official", "e.role")
    return df.where(F.col("official").isNotNull()).groupBy("official", "role").agg(F.count(F.lit(1)).alias("matches"))


def partnerships(docs: DataFrame) -> DataFrame:
    """Runs and balls for each batting pair while together, per innings.

    A partnership is a maximal run of consecutive balls of an innings with
    the same two batters at the crease (in either end). ``runs`` sums
    ``runs.total`` and ``balls`` counts legal balls; each batter's own runs
    are given too.
    """
    b = _ball_rows(docs).select(
        *MATCH_KEY, *DOC, "innings_no", "over", "ball_no", "country",
        F.col("d.batter").alias("batter"), F.col("d.non_striker").alias("non_striker"),
        F.col("d.runs.batter").alias("rb"), F.col("d.runs.total").alias("rt"), F.col("d.extras").alias("ex"),
    ).withColumn("b1", F.least("batter", "non_striker")).withColumn("b2", F.greatest("batter", "non_striker"))
    order = Window.partitionBy(*DOC, "innings_no").orderBy("over", "ball_no")
    changed = (F.lag("b1").over(order).isNull() | (F.lag("b1").over(order) != F.col("b1"))
               | (F.lag("b2").over(order) != F.col("b2")))
    b = b.withColumn("_new", changed.cast("int")).withColumn(
        "partnership_no", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return b.groupBy(*MATCH_KEY, *DOC, "innings_no", "partnership_no").agg(
        F.first("country").alias("team"),
        F.first("b1").alias("batter_1"), F.first("b2").alias("batter_2"),
        F.sum(F.col("rt").cast("long")).alias("runs"),
        _count(~is_wide_or_noball(F.col("ex"))).alias("balls"),
        F.sum(F.when(F.col("batter") == F.col("b1"), F.col("rb")).otherwise(0).cast("long")).alias("batter_1_runs"),
        F.sum(F.when(F.col("batter") == F.col("b2"), F.col("rb")).otherwise(0).cast("long")).alias("batter_2_runs"),
    ).drop(*DOC)


def late_file_report(raw_docs: DataFrame, days: int = 30) -> DataFrame:
    """Records whose match date lies more than ``days`` days before the file landed."""
    d = event_date()
    df = raw_docs.select(
        *MATCH_KEY, F.col("stg_file_name").alias("file_path"), F.col("stg_file_row_number").cast("int").alias("record_no"),
        d.alias("event_date"), F.datediff(F.to_date("stg_modified_ts"), d).alias("lag_days"),
    )
    return df.where(F.col("lag_days") > days)
