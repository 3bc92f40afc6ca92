"""Typed views of the match document and the declared warehouse tables.

The raw layer keeps ``meta``, ``info`` and ``innings`` as variants so that no
field is lost. The clean layer reads them through the types below: a variant
cast to a struct keeps the named fields, ignores the rest and gives NULL for
an absent field or a value of another type. ``players``, ``registry.people``
and ``extras`` are keyed by data (team, person, extra kind), so they are maps.
"""

from __future__ import annotations

from pyspark.sql import types as T

META_TYPE = "struct<data_version string, created string, revision int>"

INFO_TYPE = (
    "struct<"
    "balls_per_over int, city string, dates array<date>, "
    "event struct<name string, match_number string, stage string>, "
    "gender string, match_type string, match_type_number bigint, "
    "officials struct<match_referees array<string>, reserve_umpires array<string>, "
    "tv_umpires array<string>, umpires array<string>>, "
    "outcome struct<winner string, result string, method string, eliminator string, "
    "by struct<runs int, wickets int>>, "
    "overs int, player_of_match array<string>, players map<string, array<string>>, "
    "registry struct<people map<string, string>>, season string, team_type string, "
    "teams array<string>, toss struct<decision string, winner string>, venue string>"
)

WICKET_TYPE = "struct<player_out string, kind string, fielders array<variant>>"

DELIVERY_TYPE = (
    "struct<batter string, bowler string, non_striker string, "
    "runs struct<batter int, extras int, total int>, extras map<string, int>, "
    f"wickets array<{WICKET_TYPE}>>"
)

INNINGS_TYPE = (
    "array<struct<team string, "
    f"overs array<struct<over int, deliveries array<{DELIVERY_TYPE}>>>, "
    "target struct<overs double, runs int>>>"
)

MATCH_KEY = ["match_type", "gender", "match_type_number"]


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in columns])


S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()

TEAM_DIM = struct_of([("team_id", L), ("team_name", S)])
PLAYER_DIM = struct_of([("player_id", L), ("team_id", L), ("player_name", S)])
MATCH_TYPE_DIM = struct_of([("match_type_id", L), ("match_type", S)])
REFEREE_DIM = struct_of([("referee_id", L), ("referee_name", S), ("referee_type", S)])
DATE_DIM = struct_of(
    [
        ("date_id", L), ("full_dt", D), ("day", I), ("month", I), ("year", I), ("quarter", I),
        ("dayofweek", I), ("dayofmonth", I), ("dayofyear", I), ("dayofweekname", S), ("isweekend", B),
    ]
)
VENUE_ATTRIBUTES = [
    ("state", S), ("country", S), ("continent", S), ("end_names", S), ("capacity", L), ("pitch", S),
    ("flood_light", B), ("established_dt", D), ("playing_area", S), ("other_sports", S), ("curator", S),
    ("lattitude", T.DecimalType(10, 6)), ("longitude", T.DecimalType(10, 6)),
]
VENUE_DIM = struct_of([("venue_id", L), ("venue_name", S), ("city", S), *VENUE_ATTRIBUTES])

SIDE_MEASURES = [
    "overs_played", "bowls_played", "extra_bowls_played", "extra_runs_scored",
    "fours", "sixes", "total_score", "wicket_lost",
]
MATCH_FACT = struct_of(
    [(c, L) for c in ["match_id", "date_id", "referee_id", "team_a_id", "team_b_id", "match_type_id",
                      "venue_id", "total_overs", "balls_per_over"]]
    + [(f"{m}_by_team_a", L) for m in SIDE_MEASURES]
    + [(f"{m}_by_team_b", L) for m in SIDE_MEASURES]
    + [("toss_winner_team_id", L), ("toss_decision", S), ("match_result", S), ("winner_team_id", L)]
)
DELIVERY_FACT = struct_of(
    [
        ("match_id", L), ("team_id", L), ("bowler_id", L), ("batter_id", L), ("non_striker_id", L),
        ("innings_no", I), ("over", I), ("ball_no", I), ("runs", I), ("extra_runs", I),
        ("extra_type", S), ("player_out", S), ("player_out_kind", S),
    ]
)

# Declared not-null columns of the clean and star tables.
NOT_NULL = {
    "match_detail_clean": ["match_type_number"],
    "player_clean_tbl": ["match_type_number", "country", "player_name"],
    "delivery_clean_tbl": ["match_type_number", "country", "over", "bowler", "batter", "non_striker"],
    "team_dim": ["team_name"],
    "player_dim": ["team_id", "player_name"],
    "venue_dim": ["venue_name", "city"],
    "match_type_dim": ["match_type"],
    "referee_dim": ["referee_name", "referee_type"],
    "match_fact": ["match_id", "date_id", "referee_id", "team_a_id", "team_b_id", "match_type_id",
                   "venue_id", "toss_winner_team_id"],
}

# Declared primary keys.
PRIMARY_KEYS = {
    "match_detail_clean": MATCH_KEY,
    "team_dim": ["team_id"],
    "player_dim": ["player_id"],
    "venue_dim": ["venue_id"],
    "match_type_dim": ["match_type_id"],
    "date_dim": ["date_id"],
    "referee_dim": ["referee_id"],
    "match_fact": ["match_id"],
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("match_fact", "date_id", "date_dim", "date_id"),
    ("match_fact", "referee_id", "referee_dim", "referee_id"),
    ("match_fact", "team_a_id", "team_dim", "team_id"),
    ("match_fact", "team_b_id", "team_dim", "team_id"),
    ("match_fact", "toss_winner_team_id", "team_dim", "team_id"),
    ("match_fact", "winner_team_id", "team_dim", "team_id"),
    ("match_fact", "match_type_id", "match_type_dim", "match_type_id"),
    ("match_fact", "venue_id", "venue_dim", "venue_id"),
    ("delivery_fact", "match_id", "match_fact", "match_id"),
    ("delivery_fact", "team_id", "team_dim", "team_id"),
    ("delivery_fact", "bowler_id", "player_dim", "player_id"),
    ("delivery_fact", "batter_id", "player_dim", "player_id"),
    ("delivery_fact", "non_striker_id", "player_dim", "player_id"),
    ("player_dim", "team_id", "team_dim", "team_id"),
]

# Declared widths: digits for numbers, characters for text.
WIDTHS = {
    "match_fact": {
        "total_overs": 3, "balls_per_over": 1,
        "overs_played_by_team_a": 2, "overs_played_by_team_b": 2,
        "wicket_lost_by_team_a": 2, "wicket_lost_by_team_b": 2,
        **{f"{m}_by_team_{s}": 3 for m in ["bowls_played", "extra_bowls_played", "extra_runs_scored",
                                            "fours", "sixes", "total_score"] for s in "ab"},
    },
    "date_dim": {"dayofweekname": 3},
    "delivery_fact": {"extra_type": 255, "player_out": 255, "player_out_kind": 255},
}
TEXT_WIDTH_COLUMNS = {"dayofweekname", "extra_type", "player_out", "player_out_kind"}
