"""Careers of persons, followed by their registry id.

A document's registry gives each name an id that holds in that document only.
Names are therefore turned into ids inside the document, before anything is
grouped: two people who share a name stay apart, and one person spelled in two
ways is counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.plans.clean import _has_kind, _innings_balls, balls, event_date, info_col, is_wide_or_noball, other_team
from crease.plans.reports import NOT_BOWLER_WICKETS, charged_runs, credited_wickets
from crease.schemas import MATCH_KEY


def _registry_id(name: Column) -> Column:
    return F.try_element_at(info_col().getField("registry").getField("people"), name)


def squad_members(docs: DataFrame) -> DataFrame:
    """One row per name in a squad, with its registry id (null if the document gives none)."""
    squads = F.map_entries(info_col().getField("players"))
    members = F.flatten(F.transform(squads, lambda s: F.transform(
        F.coalesce(s.getField("value"), F.array().cast("array<string>")),
        lambda n: F.struct(s.getField("key").alias("team"), n.alias("name"), _registry_id(n).alias("person_id")))))
    df = docs.select(*MATCH_KEY, "stg_file_name", "stg_file_row_number", event_date().alias("event_date"),
                     F.posexplode(F.filter(members, lambda m: m.getField("name").isNotNull())).alias("_at", "m"),
                     F.transform(F.filter(members, lambda m: m.getField("name").isNotNull()),
                                 lambda m: m.getField("person_id")).alias("_ids"))
    # Of a person's entries in one document, the first stands for the match.
    first = F.array_position("_ids", F.col("m.person_id")) == F.col("_at") + 1
    return df.select(*MATCH_KEY, "stg_file_name", "stg_file_row_number", "event_date", "m.*", first.alias("counts"))


def without_id(docs: DataFrame) -> DataFrame:
    """Squad names that their document's registry doesn't know."""
    return squad_members(docs).where("person_id is null").select(
        *MATCH_KEY, "stg_file_name", "stg_file_row_number", "team", "name")


def _ball_events(docs: DataFrame) -> DataFrame:
    """Runs and wickets per ball of the persons in a squad of the match."""
    people = F.map_values(info_col().getField("players"))
    squad_ids = F.transform(F.flatten(F.filter(people, lambda names: names.isNotNull())), _registry_id)
    all_balls = F.flatten(F.transform(F.coalesce("innings", F.array()), _innings_balls))

    def event(name: Column, runs: Column, wickets: Column) -> Column:
        return F.struct(_registry_id(name).alias("person_id"), F.coalesce(runs, F.lit(0)).cast("long").alias("runs"),
                        wickets.cast("long").alias("wickets"))

    def taken(ball: Column) -> Column:
        credited = F.filter(F.coalesce(ball.getField("wickets"), F.array()), lambda w: ~F.coalesce(
            w.getField("kind").isin(*NOT_BOWLER_WICKETS), F.lit(False)))
        return F.array_size(credited)

    events = F.flatten(F.transform(all_balls, lambda b: F.array(
        event(b.getField("batter"), b.getField("runs").getField("batter"), F.lit(0)),
        event(b.getField("bowler"), F.lit(0), taken(b)))))
    useful = F.filter(events, lambda e: ((e.getField("runs") != 0) | (e.getField("wickets") != 0))
                      & F.array_contains(squad_ids, e.getField("person_id")))
    return docs.select(F.explode(useful).alias("e")).select("e.*")


def person_careers(docs: DataFrame) -> DataFrame:
    """Names, teams, matches, career span, runs and wickets of every person in a squad.

    A ball's figures count for persons in a squad of its match, whichever of
    their spellings it uses.
    """
    entries = squad_members(docs).where("person_id is not null").select(
        "person_id", "name", "team", "event_date", F.col("counts").cast("long").alias("matches"),
        F.lit(0).cast("long").alias("runs"), F.lit(0).cast("long").alias("wickets"))
    both = entries.unionByName(_ball_events(docs), allowMissingColumns=True)
    return both.groupBy("person_id").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.array_sort(F.collect_set("team")).alias("teams"),
        F.sum("matches").alias("matches"),
        F.min("event_date").alias("first_match"),
        F.max("event_date").alias("last_match"),
        F.sum("runs").alias("runs"),
        F.sum("wickets").alias("wickets"),
    )


CARD = ["runs", "balls_faced", "dismissals", "legal_balls", "runs_conceded", "wickets", "catches", "stumpings", "run_outs"]


def player_match_card(docs: DataFrame) -> DataFrame:
    """What each squad member did in each match, zeros included.

    Every ball is read once and turned into a few entries, one for each player
    who had a part in it; they are summed up together with an entry of zeros for each
    name in a squad. Names outside the squads have no card.
    """
    def entry(team: Column, name: Column, listed: bool = False, **figures: Column | int) -> Column:
        values = [figures.get(c, 0) for c in CARD]
        return F.struct(team.alias("team"), name.alias("player"), F.lit(listed).alias("listed"), *[
            (v if isinstance(v, Column) else F.lit(v)).cast("long").alias(c) for c, v in zip(CARD, values)])

    batting, bowling, d = F.col("country"), other_team(F.col("country")), F.col("d")

    def fielding(w: Column) -> Column:
        kind = w.getField("kind")
        names = F.array_distinct(F.transform(F.coalesce(w.getField("fielders"), F.array().cast("array<variant>")),
                                             lambda f: F.try_variant_get(f, "$.name", "string")))
        names = F.when(kind == "caught and bowled", F.array(d.getField("bowler"))).otherwise(names)
        return F.transform(names, lambda n: entry(
            bowling, n, catches=F.coalesce(kind.isin("caught", "caught and bowled"), F.lit(False)),
            stumpings=F.coalesce(kind == "stumped", F.lit(False)), run_outs=F.coalesce(kind == "run out", F.lit(False))))

    wickets = F.coalesce(d.getField("wickets"), F.array())
    entries = F.concat(
        F.array(
            entry(batting, d.getField("batter"), runs=F.coalesce(d.getField("runs").getField("batter"), F.lit(0)),
                  balls_faced=~_has_kind(d.getField("extras"), "wides")),
            entry(bowling, d.getField("bowler"), legal_balls=~is_wide_or_noball(d.getField("extras")),
                  runs_conceded=charged_runs(d), wickets=credited_wickets(d))),
        F.transform(wickets, lambda w: entry(batting, w.getField("player_out"), dismissals=1)),
        F.flatten(F.transform(wickets, fielding)))
    match = [*MATCH_KEY, "stg_file_name", "stg_file_row_number"]
    played = balls(docs, [*match, "info"]).select(*match, F.explode(entries).alias("e"))
    squads = docs.select(*match, F.explode(info_col().getField("players")).alias("team", "names")).select(
        *match, "team", F.explode("names").alias("name"))
    listed = squads.select(*match, entry(F.col("team"), F.col("name"), listed=True).alias("e"))
    return (
        played.unionByName(listed).where("e.player is not null")
        .groupBy(*match, "e.team", "e.player")
        .agg(F.max("e.listed").alias("listed"), *[F.sum(f"e.{c}").alias(c) for c in CARD])
        .where("listed").select(*MATCH_KEY, "team", "player", *CARD)
    )
