"""Dimensions of the star: team, player, venue, format, calendar, officials.

Builders take the winning typed documents (or tables derived from them) and
return dimension rows with surrogate ids. Teams are numbered in code-point
order of the name; the other ids are unique, dense and reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.calendar import calendar_attributes
from crease.operators.keys import dense_ids, ordered_ids
from crease.operators.joins import broadcast_if_small
from crease.plans.clean import info_col, event_date, team_slot
from crease.schemas import DATE_DIM, VENUE_ATTRIBUTES, VENUE_DIM

OFFICIAL_ROLES = [
    ("match_referees", 0, "match_referee"),
    ("reserve_umpires", 0, "reserve_umpire"),
    ("tv_umpires", 0, "tv_umpire"),
    ("umpires", 0, "umpire"),
    ("umpires", 1, "umpire"),
]


def team_names(docs: DataFrame) -> DataFrame:
    """Distinct names from both team slots, read in one scan."""
    return (
        docs.select(F.explode(F.array(team_slot(0), team_slot(1))).alias("team_name"))
        .where(F.col("team_name").isNotNull())
        .distinct()
    )


def team_dim(docs: DataFrame) -> DataFrame:
    return ordered_ids(team_names(docs), "team_name", "team_id")


def player_pairs(docs: DataFrame) -> DataFrame:
    """Distinct (team name, player name) pairs from the players maps."""
    df = docs.select(F.explode(info_col().getField("players")).alias("team_name", "names"))
    return df.select("team_name", F.explode("names").alias("player_name")).where(
        F.col("player_name").isNotNull()
    ).distinct()


def player_dim(docs: DataFrame, teams: DataFrame) -> DataFrame:
    pairs = player_pairs(docs).join(broadcast_if_small(teams), "team_name").select("team_id", "player_name").distinct()
    return dense_ids(pairs, ["team_id", "player_name"], "player_id").select("player_id", "team_id", "player_name")


def city_or_na(city=None):
    return F.coalesce(city if city is not None else info_col().getField("city"), F.lit("NA"))


def venue_pairs(docs: DataFrame) -> DataFrame:
    return (
        docs.select(info_col().getField("venue").alias("venue_name"), city_or_na().alias("city"))
        .where(F.col("venue_name").isNotNull())
        .distinct()
    )


def conform(df: DataFrame, schema) -> DataFrame:
    """Project onto a declared schema: missing columns become typed NULLs."""
    cols = set(df.columns)
    return df.select(
        *[(F.col(f.name).cast(f.dataType) if f.name in cols else F.lit(None).cast(f.dataType)).alias(f.name)
          for f in schema.fields]
    )


def venue_dim(docs: DataFrame) -> DataFrame:
    return conform(dense_ids(venue_pairs(docs), ["venue_name", "city"], "venue_id"), VENUE_DIM)


def venue_dim_enriched(docs: DataFrame, grounds: DataFrame) -> DataFrame:
    """The venue dimension with attributes from a grounds table."""
    return with_ground_attributes(dense_ids(venue_pairs(docs), ["venue_name", "city"], "venue_id"), grounds)


def with_ground_attributes(venues: DataFrame, grounds: DataFrame) -> DataFrame:
    """Rows of the venue dimension for ``(venue_id, venue_name, city)``.

    A ground matches a venue when the names agree ignoring case and
    surrounding white space and its city is equal or NULL. Exact duplicate
    ground rows count once; with several differing matches nothing is filled.
    """
    g = grounds.distinct().select(
        F.lower(F.trim(F.col("venue_name"))).alias("_g_name"),
        F.col("city").alias("_g_city"),
        *[F.col("latitude" if n == "lattitude" else n).cast(t).alias(n) for n, t in VENUE_ATTRIBUTES],
    )
    attrs = [n for n, _ in VENUE_ATTRIBUTES]
    cand = venues.join(
        g,
        (F.lower(F.trim(venues["venue_name"])) == g["_g_name"])
        & (g["_g_city"].isNull() | (g["_g_city"] == venues["city"])),
        "inner",
    )
    picked = cand.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(n, ignorenulls=False).alias(n) for n in attrs]
    ).where("_n = 1").drop("_n")
    return conform(venues.join(picked, "venue_id", "left"), VENUE_DIM)


def unmatched_venues(docs: DataFrame, grounds: DataFrame) -> DataFrame:
    """(venue, city) pairs of the documents that no grounds row matches, with their match counts."""
    pairs = docs.select(info_col().getField("venue").alias("venue_name"), city_or_na().alias("city")) \
        .where(F.col("venue_name").isNotNull()).groupBy("venue_name", "city").agg(F.count(F.lit(1)).alias("matches"))
    g = grounds.select(F.lower(F.trim(F.col("venue_name"))).alias("_g_name"), F.col("city").alias("_g_city")).distinct()
    cond = (F.lower(F.trim(pairs["venue_name"])) == g["_g_name"]) & (g["_g_city"].isNull() | (g["_g_city"] == pairs["city"]))
    return pairs.join(g, cond, "left_anti")


def new_team_names(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """Team names of ``docs`` that the team dimension does not hold yet (set difference)."""
    return team_names(docs).subtract(teams.select("team_name"))


def match_type_dim(docs: DataFrame) -> DataFrame:
    fmt = docs.select(F.col("match_type")).where(F.col("match_type").isNotNull()).distinct()
    return ordered_ids(fmt, "match_type", "match_type_id")


def _date_bounds(docs: DataFrame) -> DataFrame:
    return docs.agg(F.min(event_date()).alias("lo"), F.max(event_date()).alias("hi")).where(F.col("lo").isNotNull())


def match_date_range(docs: DataFrame) -> DataFrame:
    """First and last match date and the number of days between them, inclusive."""
    return _date_bounds(docs).select(
        F.col("lo").alias("first_match_date"), F.col("hi").alias("last_match_date"),
        (F.datediff("hi", "lo") + 1).cast("long").alias("days"))


def date_spine(docs: DataFrame) -> DataFrame:
    """Every day from the least to the greatest match date (one row per day)."""
    return _date_bounds(docs).select(F.explode(F.sequence("lo", "hi")).alias("full_dt"))


def calendar_rows(days: DataFrame, first_day) -> DataFrame:
    """Date-dimension rows for ``days``; ids count days from ``first_day`` (id 1)."""
    d = F.col("full_dt")
    return days.select(
        (F.datediff(d, first_day) + 1).cast("long").alias("date_id"), d, *calendar_attributes(d)
    ).select(*[f.name for f in DATE_DIM.fields])


def date_dim(docs: DataFrame) -> DataFrame:
    """The calendar over the match-date range; the first day has id 1."""
    days = _date_bounds(docs).select("lo", F.explode(F.sequence("lo", "hi")).alias("full_dt"))
    return calendar_rows(days, F.col("lo"))


def official_slots(docs: DataFrame) -> DataFrame:
    """(referee_name, referee_type) for the five official slots of each match."""
    o = info_col().getField("officials")
    slots = F.array(*[F.struct(F.get(o.getField(lst), i).alias("referee_name"), F.lit(role).alias("referee_type"))
                      for lst, i, role in OFFICIAL_ROLES])
    return docs.select(F.explode(slots).alias("s")).select("s.referee_name", "s.referee_type")


UNKNOWN_REFEREE = (0, "Unknown", "unknown")


def referee_dim(docs: DataFrame) -> DataFrame:
    pairs = official_slots(docs).where(F.col("referee_name").isNotNull()).distinct()
    ids = dense_ids(pairs, ["referee_name", "referee_type"], "referee_id")
    unknown = docs.sparkSession.createDataFrame([UNKNOWN_REFEREE], "referee_id long, referee_name string, referee_type string")
    return unknown.unionByName(ids.select("referee_id", "referee_name", "referee_type"))
