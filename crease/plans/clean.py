"""The clean layer: match header, roster, deliveries and officials.

All builders take typed documents (``crease.plans.documents``) and are
narrow plans: field reads, generators and higher-order functions evaluated
per document, with no shuffle. Per-innings figures are computed inside the
document with ``aggregate``/``filter`` over its own arrays, so they need no
explode-and-regroup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.flatten import flatten_array, flatten_array_outer, flatten_map, flatten_map_outer
from crease.schemas import MATCH_KEY
from crease.sources.records import LINEAGE_COLUMNS


def info_col() -> Column:
    """The typed ``info`` struct of a document row."""
    return F.col("info")


HEADER_COLUMNS = [
    *MATCH_KEY, "event_name", "match_stage", "event_date", "event_year", "event_month", "event_day",
    "season", "team_type", "overs", "balls_per_over", "city", "venue", "first_team", "second_team",
    "match_result", "winner", "toss_winner", "toss_decision", *LINEAGE_COLUMNS,
]


def first_upper(c: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def match_result(info: Column | None = None) -> Column:
    info = info if info is not None else info_col()
    outcome = info.getField("outcome")
    result = outcome.getField("result")
    return (
        F.when(outcome.getField("winner").isNotNull(), F.lit("Result Declared"))
        .when(result == "tie", F.lit("Tie"))
        .when(result == "no result", F.lit("No Result"))
        .otherwise(result)
    )


def event_date(info: Column | None = None) -> Column:
    info = info if info is not None else info_col()
    return F.get(info.getField("dates"), 0)


def team_slot(i: int, info: Column | None = None) -> Column:
    info = info if info is not None else info_col()
    return F.get(info.getField("teams"), i)


def other_team(team: Column, info: Column | None = None) -> Column:
    """The name in ``teams`` that is not ``team``."""
    info = info if info is not None else info_col()
    a, b = team_slot(0, info), team_slot(1, info)
    return F.when(team == a, b).when(team == b, a)


def match_header(docs: DataFrame) -> DataFrame:
    """One clean header row per document."""
    event = info_col().getField("event")
    outcome = info_col().getField("outcome")
    toss = info_col().getField("toss")
    d = event_date()
    return docs.select(
        *MATCH_KEY,
        event.getField("name").alias("event_name"),
        F.coalesce(event.getField("match_number"), event.getField("stage"), F.lit("NA")).alias("match_stage"),
        d.alias("event_date"),
        F.year(d).alias("event_year"),
        F.month(d).alias("event_month"),
        F.dayofmonth(d).alias("event_day"),
        info_col().getField("season").alias("season"),
        info_col().getField("team_type").alias("team_type"),
        info_col().getField("overs").alias("overs"),
        info_col().getField("balls_per_over").alias("balls_per_over"),
        info_col().getField("city").alias("city"),
        info_col().getField("venue").alias("venue"),
        team_slot(0).alias("first_team"),
        team_slot(1).alias("second_team"),
        match_result().alias("match_result"),
        F.coalesce(outcome.getField("winner"), F.lit("NA")).alias("winner"),
        toss.getField("winner").alias("toss_winner"),
        first_upper(toss.getField("decision")).alias("toss_decision"),
        *LINEAGE_COLUMNS,
    )


def player_roster(docs: DataFrame) -> DataFrame:
    """One row per name in each team list of ``info.players``."""
    df = docs.select(*MATCH_KEY, info_col().getField("players").alias("players"), *LINEAGE_COLUMNS)
    df = flatten_map(df, "players", "country", "names")
    df = flatten_array(df, "names", "player_name")
    return df.select(*MATCH_KEY, "country", "player_name", *LINEAGE_COLUMNS)


def match_officials(docs: DataFrame) -> DataFrame:
    """First referee, reserve and TV umpire, and both field umpires of each match."""
    o = info_col().getField("officials")
    return docs.select(
        *MATCH_KEY,
        F.get(o.getField("match_referees"), 0).alias("match_referee"),
        F.get(o.getField("reserve_umpires"), 0).alias("reserve_umpire"),
        F.get(o.getField("tv_umpires"), 0).alias("tv_umpire"),
        F.get(o.getField("umpires"), 0).alias("first_umpire"),
        F.get(o.getField("umpires"), 1).alias("second_umpire"),
    )


def _has_kind(extras: Column, kind: str) -> Column:
    return F.coalesce(F.map_contains_key(extras, F.lit(kind)), F.lit(False))


def is_wide_or_noball(extras: Column) -> Column:
    return _has_kind(extras, "wides") | _has_kind(extras, "noballs")


def balls(docs: DataFrame, keep: list[Column | str] | None = None) -> DataFrame:
    """One row per ball: innings_no, over (1-based), ball_no and the ball struct ``d``.

    ``keep`` lists document-level columns carried along (default: key and info).
    """
    keep = keep if keep is not None else [*MATCH_KEY, "info"]
    df = docs.select(*keep, F.posexplode("innings").alias("_ip", "inn"))
    df = df.select(
        "*",
        (F.col("_ip") + 1).cast("int").alias("innings_no"),
        F.col("inn.team").alias("country"),
        F.posexplode("inn.overs").alias("_op", "ov"),
    ).drop("_ip", "inn")
    df = df.select(
        "*",
        (F.col("ov.over") + 1).cast("int").alias("over"),
        F.posexplode("ov.deliveries").alias("_bp", "d"),
    ).drop("_op", "ov")
    return df.withColumn("ball_no", (F.col("_bp") + 1).cast("int")).drop("_bp")


DELIVERY_COLUMNS = [
    *MATCH_KEY, "innings_no", "over", "ball_no", "country", "bowling_team", "batter", "bowler",
    "non_striker", "runs", "extras", "total", "extras_by_kind", "wickets",
]


def _wickets(wickets: Column) -> Column:
    """The wickets list with the fielders' names as text."""
    return F.transform(wickets, lambda w: F.struct(
        w.getField("player_out").alias("player_out"), w.getField("kind").alias("kind"),
        F.transform(w.getField("fielders"), lambda f: F.struct(F.try_variant_get(f, "$.name", "string").alias("name")))
        .alias("fielders")))


def delivery_detail(docs: DataFrame, lineage: bool = False) -> DataFrame:
    """Exactly one row per ball bowled."""
    extra = LINEAGE_COLUMNS if lineage else []
    b = balls(docs, [*MATCH_KEY, "info", *extra])
    return b.select(
        *MATCH_KEY,
        "innings_no",
        "over",
        "ball_no",
        "country",
        other_team(F.col("country")).alias("bowling_team"),
        F.col("d.batter").alias("batter"),
        F.col("d.bowler").alias("bowler"),
        F.col("d.non_striker").alias("non_striker"),
        F.col("d.runs.batter").alias("runs"),
        F.col("d.runs.extras").alias("extras"),
        F.col("d.runs.total").alias("total"),
        F.col("d.extras").alias("extras_by_kind"),
        _wickets(F.col("d.wickets")).alias("wickets"),
        *extra,
    )


FLAT_REFERENCE_COLUMNS = [
    "match_type_number", "country", "over", "bowler", "batter", "non_striker", "runs", "extras", "total",
    "extra_type", "extra_runs", "player_out", "player_out_kind", "player_out_fielders",
]


def delivery_flat_reference(docs: DataFrame) -> DataFrame:
    """The legacy flattened layout: a ball repeats once per extra kind times once per wicket."""
    b = balls(docs, ["match_type_number"]).select(
        "match_type_number", "country", "over",
        F.col("d.bowler").alias("bowler"), F.col("d.batter").alias("batter"),
        F.col("d.non_striker").alias("non_striker"), F.col("d.runs.batter").alias("runs"),
        F.col("d.runs.extras").alias("extras"), F.col("d.runs.total").alias("total"),
        F.col("d.extras").alias("_extras"), F.col("d.wickets").alias("_wickets"),
    )
    b = flatten_map_outer(b, "_extras", "extra_type", "extra_runs")
    b = flatten_array_outer(b, "_wickets", "w")
    return b.select(
        *FLAT_REFERENCE_COLUMNS[:9],
        "extra_type",
        "extra_runs",
        F.col("w.player_out").alias("player_out"),
        F.col("w.kind").alias("player_out_kind"),
        F.when(F.col("w.fielders").isNotNull(), F.to_variant_object(F.col("w.fielders"))).alias("player_out_fielders"),
    )


def wicket_events(docs: DataFrame) -> DataFrame:
    """Every dismissal with its ball position, kind, bowler and fielders."""
    b = balls(docs).select(*MATCH_KEY, "innings_no", "over", "ball_no", "country",
                           F.col("d.bowler").alias("bowler"), F.col("d.wickets").alias("_w"))
    b = flatten_array(b, "_w", "w", position="wicket_no")
    return b.select(
        *MATCH_KEY, "innings_no", "over", "ball_no", "wicket_no", "country",
        F.col("w.player_out").alias("player_out"),
        F.col("w.kind").alias("kind"),
        "bowler",
        F.coalesce(F.transform(F.col("w.fielders"), lambda f: F.try_variant_get(f, "$.name", "string")),
                   F.array().cast("array<string>")).alias("fielders"),
    )


def _innings_balls(inn: Column) -> Column:
    return F.flatten(F.transform(F.coalesce(inn.getField("overs"), F.array()),
                                 lambda o: F.coalesce(o.getField("deliveries"), F.array())))


def _sum_over(arr: Column, value) -> Column:
    return F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(value(x), F.lit(0)).cast("long"))


def innings_figures(inn: Column) -> dict[str, Column]:
    """Per-innings totals computed inside the document."""
    bs = _innings_balls(inn)
    return {
        "runs": _sum_over(bs, lambda d: d.getField("runs").getField("total")),
        "wickets": _sum_over(bs, lambda d: F.array_size(d.getField("wickets"))),
        "legal_balls": F.array_size(F.filter(bs, lambda d: ~is_wide_or_noball(d.getField("extras")))).cast("long"),
        "overs_used": F.array_size(F.filter(F.coalesce(inn.getField("overs"), F.array()),
                                            lambda o: F.coalesce(F.array_size(o.getField("deliveries")), F.lit(0)) > 0)).cast("long"),
        "balls": F.array_size(bs).cast("long"),
    }


def innings_summary(docs: DataFrame) -> DataFrame:
    """One row per innings: team, runs, wickets, legal balls, overs used, target."""
    df = docs.select(*MATCH_KEY, F.posexplode("innings").alias("_ip", "inn"))
    f = innings_figures(F.col("inn"))
    return df.select(
        *MATCH_KEY,
        (F.col("_ip") + 1).cast("int").alias("innings_no"),
        F.col("inn.team").alias("team"),
        f["runs"].alias("runs"),
        f["wickets"].alias("wickets"),
        f["legal_balls"].alias("legal_balls"),
        f["overs_used"].alias("overs_used"),
        F.col("inn.target.runs").alias("target_runs"),
    )


def side_totals(docs: DataFrame) -> DataFrame:
    """Per document and side in ``teams``: runs and wickets over all its innings.

    Computed per document from its own innings array, so no shuffle.
    """
    def side(i: int) -> Column:
        team = team_slot(i)
        own = F.filter(F.coalesce(F.col("innings"), F.array()), lambda inn: inn.getField("team") == team)
        bs = F.flatten(F.transform(own, _innings_balls))
        return F.struct(
            team.alias("team"),
            _sum_over(bs, lambda d: d.getField("runs").getField("total")).alias("runs"),
            _sum_over(bs, lambda d: F.array_size(d.getField("wickets"))).alias("wickets"),
        )

    df = docs.select(*MATCH_KEY, "info", F.array(side(0), side(1)).alias("_sides"))
    df = df.select(*MATCH_KEY, "info", F.posexplode("_sides").alias("side_no", "s")).where(F.col("s.team").isNotNull())
    return df.select(
        *MATCH_KEY,
        F.col("s.team").alias("team"),
        F.col("s.runs").alias("runs"),
        F.col("s.wickets").alias("wickets"),
        F.col("info.outcome.winner").alias("winner"),
        "side_no",
    )


def in_match_order(docs: DataFrame) -> DataFrame:
    """What deliveries need of the documents, dealt out in ranges of the match key.

    Files written from it each hold few matches next to each other, so a reader
    of one match can tell by their statistics which to skip. Documents without a
    key are dealt out by their file.
    """
    order = [*MATCH_KEY, "stg_file_name", "stg_file_row_number"]
    needed = docs.select(*MATCH_KEY, F.struct("info.teams").alias("info"), "innings", *LINEAGE_COLUMNS)
    return needed.repartitionByRange(*order).sortWithinPartitions(*order)


def single_match_deliveries(deliveries: DataFrame, match_type: str, gender: str, match_type_number: int) -> DataFrame:
    """The clean deliveries of one match, in bowling order."""
    one = deliveries.where(
        (F.col("match_type") == match_type) & (F.col("gender") == gender)
        & (F.col("match_type_number") == F.lit(match_type_number).cast("long"))
    )
    return (
        one.select("innings_no", "over", "ball_no", "country", "batter", "bowler", "non_striker", "runs", "total")
        .orderBy("innings_no", "over", "ball_no")
    )


def table_preview(header: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the clean header."""
    return header.select(*MATCH_KEY, "venue", "first_team", "second_team").limit(n)
