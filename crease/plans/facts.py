"""Facts of the star: one row per match and one row per ball.

Per-side measures of a match are computed inside each document with
higher-order functions over its own innings, so the match fact needs no
shuffle of deliveries: only the small dimension lookups join. Dimensions are
bounded by nature (teams, formats, venues, officials, days) and are joined
by broadcast. Teams and players of a ball are looked up once for each match:
its few dozen names become a map to ids that every ball reads, so no join sees
the balls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.joins import broadcast_if_small
from crease.operators.keys import dense_ids
from crease.plans.clean import (
    info_col,
    _innings_balls,
    _sum_over,
    event_date,
    first_upper,
    is_wide_or_noball,
    match_result,
    other_team,
    team_slot,
    balls,
)
from crease.plans.dimensions import city_or_na
from crease.schemas import DELIVERY_FACT, MATCH_FACT, MATCH_KEY, SIDE_MEASURES



def match_ids(docs: DataFrame) -> DataFrame:
    """A surrogate ``match_id`` per winning document, keyed by its lineage."""
    keys = docs.select("stg_file_name", "stg_file_row_number")
    return dense_ids(keys, ["stg_file_name", "stg_file_row_number"], "match_id")


def with_match_ids(docs: DataFrame) -> DataFrame:
    """Attach ``match_id`` at document grain, before any ball is exploded.

    A loaded document has had its number since it was written. Only documents
    that were never stored are numbered here, which takes a join.
    """
    if "record_id" in docs.columns:
        return docs.withColumn("match_id", F.col("record_id"))
    return docs.join(match_ids(docs), ["stg_file_name", "stg_file_row_number"])


def _lookup(df: DataFrame, dim: DataFrame, left_on: Column | list, dim_cols: list[str], id_col: str, alias: str) -> DataFrame:
    """Left join to a dimension under a role name; unmatched rows keep a NULL id.

    Dimensions here (teams, formats, venues, officials, days) are small by
    nature; the broadcast is still behind a row-count check.
    """
    d = broadcast_if_small(dim).select(*[F.col(c).alias(f"{alias}__{c}") for c in dim_cols], F.col(id_col).alias(alias))
    lefts = left_on if isinstance(left_on, list) else [left_on]
    cond = None
    for l, c in zip(lefts, dim_cols):
        e = l == F.col(f"{alias}__{c}")
        cond = e if cond is None else cond & e
    return df.join(d, cond, "left").drop(*[f"{alias}__{c}" for c in dim_cols])


def _lookup_each(df: DataFrame, roles: list[tuple[str, DataFrame, list[str], list[str], str]]) -> DataFrame:
    """Look up several names of each match at once; names that are null or unknown give a NULL id.

    A role is the new column, the dimension, the columns with the name, those of
    the dimension and its id. All dimensions are sent out together, as one small
    table, instead of once for each role.
    """
    def key(columns: list[str]) -> Column:
        return F.array(*[F.col(c).cast("string") for c in columns])

    members, names = {}, []
    for role, dim, columns, dim_columns, id_col in roles:
        members[id_col] = dim.select(F.lit(id_col).alias("_kind"), key(dim_columns).alias("_name"), F.col(id_col).alias("_id"))
        names.append(F.struct(F.lit(role).alias("role"), F.lit(id_col).alias("_kind"), key(columns).alias("_name")))
    used = df.select("match_id", F.inline(F.array(*names))).where(F.forall("_name", lambda part: part.isNotNull()))
    found = used.join(broadcast_if_small(reduce(DataFrame.unionByName, members.values())), ["_kind", "_name"])
    ids = found.groupBy("match_id").agg(*[F.max(F.when(F.col("role") == r[0], F.col("_id"))).alias(r[0]) for r in roles])
    return df.join(ids, "match_id", "left")


def match_keys(docs: DataFrame, dims: dict[str, DataFrame], more: list[Column] | None = None,
               teams: dict[str, str] | None = None) -> DataFrame:
    """Each match's date, team, format, venue and referee ids.

    ``more`` are further columns, computed from the document before the lookups,
    so that the joins carry a few values for each match and never its innings.
    ``teams`` names those of them that hold a team, by the column for its id.
    """
    o = info_col().getField("officials")
    df = docs.select(
        *MATCH_KEY, "match_id", "stg_file_name", "stg_file_row_number", "revision", city_or_na().alias("city"), *(more or []),
        event_date().alias("_date"), team_slot(0).alias("_ta"), team_slot(1).alias("_tb"),
        info_col().getField("venue").alias("_venue"), city_or_na().alias("_city"),
        F.get(o.getField("match_referees"), 0).alias("_referee"),
    )
    team, venue = ["team_name"], ["venue_name", "city"]
    refs = dims["referee_dim"].where(F.col("referee_type") == "match_referee")
    df = _lookup_each(df, [
        ("date_id", dims["date_dim"], ["_date"], ["full_dt"], "date_id"),
        ("team_a_id", dims["team_dim"], ["_ta"], team, "team_id"),
        ("team_b_id", dims["team_dim"], ["_tb"], team, "team_id"),
        ("match_type_id", dims["match_type_dim"], ["match_type"], ["match_type"], "match_type_id"),
        ("venue_id", dims["venue_dim"], ["_venue", "_city"], venue, "venue_id"),
        ("_ref_id", refs, ["_referee"], ["referee_name"], "referee_id"),
        *[(role, dims["team_dim"], [name], team, "team_id") for role, name in (teams or {}).items()],
    ])
    return df.withColumn(
        "referee_id", F.when(F.col("_referee").isNull(), F.lit(0).cast("long")).otherwise(F.col("_ref_id"))
    ).drop("_ref_id", "_date", "_ta", "_tb", "_venue", "_city", "_referee")


def side_measures(team: Column) -> dict[str, Column]:
    """The eight measures of one side over every innings it batted (0 if none)."""
    own = F.filter(F.coalesce(F.col("innings"), F.array()), lambda inn: inn.getField("team") == team)
    bs = F.flatten(F.transform(own, _innings_balls))

    def count_if(pred) -> Column:
        return F.array_size(F.filter(bs, pred)).cast("long")

    overs = F.aggregate(
        own, F.lit(0).cast("long"),
        lambda acc, inn: acc + F.array_size(F.array_distinct(F.transform(
            F.filter(F.coalesce(inn.getField("overs"), F.array()),
                     lambda o: F.coalesce(F.array_size(o.getField("deliveries")), F.lit(0)) > 0),
            lambda o: o.getField("over")))).cast("long"),
    )
    return {
        "overs_played": overs,
        "bowls_played": count_if(lambda d: ~is_wide_or_noball(d.getField("extras"))),
        "extra_bowls_played": count_if(lambda d: is_wide_or_noball(d.getField("extras"))),
        "extra_runs_scored": _sum_over(bs, lambda d: d.getField("runs").getField("extras")),
        "fours": count_if(lambda d: F.coalesce(d.getField("runs").getField("batter") == 4, F.lit(False))),
        "sixes": count_if(lambda d: F.coalesce(d.getField("runs").getField("batter") == 6, F.lit(False))),
        "total_score": _sum_over(bs, lambda d: d.getField("runs").getField("total")),
        "wicket_lost": _sum_over(bs, lambda d: F.array_size(d.getField("wickets"))),
    }


def match_fact(docs: DataFrame, dims: dict[str, DataFrame], keep_key: bool = False) -> DataFrame:
    """One row per winning document: ids, toss, result and eight measures per side.

    ``docs`` carry ``match_id`` (see ``with_match_ids``). With ``keep_key`` the rows
    also have the match key, the document's place in its file, its revision and the
    city, which a match without a venue has no other place for.
    """
    toss = info_col().getField("toss")
    a, b = side_measures(team_slot(0)), side_measures(team_slot(1))
    df = match_keys(docs, dims, [
        info_col().getField("overs").cast("long").alias("total_overs"),
        info_col().getField("balls_per_over").cast("long").alias("balls_per_over"),
        *[a[m].alias(f"{m}_by_team_a") for m in SIDE_MEASURES],
        *[b[m].alias(f"{m}_by_team_b") for m in SIDE_MEASURES],
        first_upper(toss.getField("decision")).alias("toss_decision"),
        match_result().alias("match_result"),
        toss.getField("winner").alias("_toss_winner"),
        info_col().getField("outcome").getField("winner").alias("_winner"),
    ], {"toss_winner_team_id": "_toss_winner", "winner_team_id": "_winner"})
    cols = [f.name for f in MATCH_FACT.fields]
    keys = [*MATCH_KEY, "stg_file_name", "stg_file_row_number", "revision", "city"] if keep_key else []
    return df.select(*keys, *cols)


def _joined_sorted(arr: Column) -> Column:
    """Values sorted ascending and joined by ','; 'None' when there are none."""
    s = F.array_join(F.array_sort(F.filter(arr, lambda x: x.isNotNull())), ",")
    return F.when(F.coalesce(F.array_size(F.filter(arr, lambda x: x.isNotNull())), F.lit(0)) > 0, s).otherwise(F.lit("None"))


def _named(team: Column, player: Column) -> Column:
    return F.struct(team.alias("team"), player.alias("player"))


# Stands for the team itself among its players' names, which are never empty.
_TEAM = ""


def match_name_ids(docs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``(match_id, ids)``: a map from each (team, player) that a match's balls name to the player's id.

    Batters are looked up in the innings' team and bowlers in the other one. The
    player '' stands for the team. Names without an id are left out.
    """
    def named(team: Column, players: Column) -> Column:
        return F.transform(F.array_distinct(players), lambda player: _named(team, player))

    def names(inn: Column) -> Column:
        batting, bowling, bs = inn.getField("team"), other_team(inn.getField("team")), _innings_balls(inn)
        return F.concat(
            F.array(_named(batting, F.lit(_TEAM)), _named(bowling, F.lit(_TEAM))),
            named(batting, F.concat(bs.getField("batter"), bs.getField("non_striker"))),
            named(bowling, bs.getField("bowler")))

    used = docs.select("match_id", F.explode(F.array_distinct(
        F.flatten(F.transform(F.coalesce("innings", F.array()), names)))).alias("name"))
    used = used.where("name.team is not null and name.player is not null")
    used = _lookup(used, dims["team_dim"], F.col("name.team"), ["team_name"], "team_id", "team_id")
    # The player dimension grows with the data: broadcast only below the row bound.
    used = _lookup(used, dims["player_dim"], [F.col("team_id"), F.col("name.player")], ["team_id", "player_name"],
                   "player_id", "player_id")
    found = F.when(F.col("name.player") == _TEAM, F.col("team_id")).otherwise(F.col("player_id"))
    return used.select("match_id", "name", found.alias("id")).where("id is not null").groupBy("match_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "id"))).alias("ids"))


def delivery_fact(docs: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per ball with match, team and player ids, runs and labels.

    ``docs`` carry ``match_id`` (see ``with_match_ids``).
    """
    named = docs.select("match_id", "info", "innings").join(match_name_ids(docs, dims), "match_id", "left")
    b = balls(named, ["match_id", "info", "ids"])
    batting, bowling = F.col("country"), other_team(F.col("country"))

    def id_of(team: Column, player: Column) -> Column:
        return F.element_at("ids", _named(team, player))

    return b.select(
        "match_id", id_of(batting, F.lit(_TEAM)).alias("team_id"),
        id_of(bowling, F.col("d.bowler")).alias("bowler_id"), id_of(batting, F.col("d.batter")).alias("batter_id"),
        id_of(batting, F.col("d.non_striker")).alias("non_striker_id"),
        "innings_no", "over", "ball_no", F.col("d.runs.batter").alias("runs"),
        F.coalesce(F.col("d.runs.extras"), F.lit(0)).alias("extra_runs"),
        _joined_sorted(F.coalesce(F.map_keys("d.extras"), F.array().cast("array<string>"))).alias("extra_type"),
        _joined_sorted(F.coalesce(F.transform("d.wickets", lambda w: w.getField("player_out")),
                                  F.array().cast("array<string>"))).alias("player_out"),
        _joined_sorted(F.coalesce(F.transform("d.wickets", lambda w: w.getField("kind")),
                                  F.array().cast("array<string>"))).alias("player_out_kind"),
    ).select(*[f.name for f in DELIVERY_FACT.fields])


def match_fact_reference(flat: DataFrame, header: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The legacy match fact, with its known faults kept for comparison.

    ``flat`` is the flattened delivery table (a ball repeats per extra kind
    and per wicket) and ``header`` the clean header of all loaded documents.
    As in the legacy build: overs are the highest over number, balls are row
    counts, extra balls sum ``runs.extras`` over rows, fours and sixes are 0,
    overs are 50 and balls per over 6, the referee is 0, and matches without
    a winner, a city or deliveries, or outside the calendar, are dropped.
    The match key is the match number alone.
    """
    # Deliveries are summed per match number and side first, so no ball meets a header.
    sides = flat.groupBy("match_type_number", "country").agg(
        F.count("*").alias("balls"), F.max("over").alias("over"), F.sum("extras").alias("extras"),
        F.sum("extra_runs").alias("extra_runs"), F.sum("runs").alias("runs"), F.count("player_out").alias("wickets"))
    numbers = sides.groupBy(F.col("match_type_number").alias("_number")).agg(F.sum("balls").alias("_all"))

    def side(s: str) -> DataFrame:
        return sides.select(F.col("match_type_number").alias(f"_number_{s}"), F.col("country").alias(f"_country_{s}"),
                            F.struct("balls", "over", "extras", "extra_runs", "runs", "wickets").alias(f"_{s}"))

    joined = (
        header.join(dims["date_dim"], header["event_date"] == dims["date_dim"]["full_dt"])
        .join(dims["team_dim"].select(F.col("team_name").alias("_fa"), F.col("team_id").alias("team_a_id")),
              F.col("first_team") == F.col("_fa"))
        .join(dims["team_dim"].select(F.col("team_name").alias("_fb"), F.col("team_id").alias("team_b_id")),
              F.col("second_team") == F.col("_fb"))
        .join(dims["match_type_dim"].select(F.col("match_type").alias("_mt"), "match_type_id"),
              F.col("match_type") == F.col("_mt"))
        .join(dims["venue_dim"].select(F.col("venue_name").alias("_vn"), F.col("city").alias("_vc"), "venue_id"),
              (F.col("venue") == F.col("_vn")) & (F.col("city") == F.col("_vc")))
        .join(dims["team_dim"].select(F.col("team_name").alias("_tw"), F.col("team_id").alias("toss_winner_team_id")),
              F.col("toss_winner") == F.col("_tw"))
        .join(dims["team_dim"].select(F.col("team_name").alias("_ww"), F.col("team_id").alias("winner_team_id")),
              F.col("winner") == F.col("_ww"))
        .join(numbers, F.col("match_type_number") == F.col("_number"))
        .join(side("a"), (F.col("_number") == F.col("_number_a")) & (F.col("first_team") == F.col("_country_a")), "left")
        .join(side("b"), (F.col("_number") == F.col("_number_b")) & (F.col("second_team") == F.col("_country_b")), "left")
    )

    def measures(s: str) -> list[Column]:
        own = F.col(f"_{s}")
        balls = F.coalesce(own.getField("balls"), F.lit(0))

        def value(field: str) -> Column:
            # Other rows of the number count as 0, so a sum is null only where there are none.
            found = own.getField(field)
            return F.when(F.col("_all") > balls, F.coalesce(found, F.lit(0))).otherwise(found)

        return [
            F.max(value("over")).cast("long").alias(f"overs_played_by_team_{s}"),
            F.sum(balls).alias(f"bowls_played_by_team_{s}"),
            F.sum(value("extras")).alias(f"extra_bowls_played_by_team_{s}"),
            F.sum(value("extra_runs")).alias(f"extra_runs_scored_by_team_{s}"),
            F.lit(0).cast("long").alias(f"fours_by_team_{s}"),
            F.lit(0).cast("long").alias(f"sixes_by_team_{s}"),
            (F.sum(value("runs")) + F.sum(value("extra_runs"))).alias(f"total_score_by_team_{s}"),
            F.sum(value("wickets")).alias(f"wicket_lost_by_team_{s}"),
        ]

    keys = ["match_type_number", "date_id", "team_a_id", "team_b_id", "match_type_id", "venue_id",
            "toss_winner_team_id", "toss_decision", "match_result", "winner_team_id"]
    agg = joined.groupBy(*keys).agg(*measures("a"), *measures("b"))
    return agg.select(
        F.col("match_type_number").alias("match_id"), "date_id", F.lit(0).cast("long").alias("referee_id"),
        "team_a_id", "team_b_id", "match_type_id", "venue_id",
        F.lit(50).cast("long").alias("total_overs"), F.lit(6).cast("long").alias("balls_per_over"),
        *[f"{m}_by_team_{s}" for s in "ab" for m in SIDE_MEASURES],
        "toss_winner_team_id", "toss_decision", "match_result", "winner_team_id",
    )


def delivery_fact_reference(flat: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The legacy delivery fact: repeated balls, players looked up by name alone.

    The legacy table repeats a row for every combination of the ids that its
    three names have in different teams. Here the row stands once, with the ids
    of each name, and ``copies`` says how often the legacy table holds it.
    """
    ids = dims["player_dim"].groupBy("player_name").agg(F.array_sort(F.collect_list("player_id")).alias("ids"))
    ids = broadcast_if_small(ids)
    out = flat.join(broadcast_if_small(dims["team_dim"]), F.col("country") == F.col("team_name"))
    roles = ["bowler", "batter", "non_striker"]
    for role in roles:
        named = ids.select(F.col("player_name").alias(f"_{role}"), F.col("ids").alias(f"{role}_ids"))
        out = out.join(named, F.col(role) == F.col(f"_{role}"))
    sizes = [F.array_size(f"{role}_ids").cast("long") for role in roles]
    return out.select(
        F.col("match_type_number").alias("match_id"), "team_id", *[f"{role}_ids" for role in roles],
        "over", "runs", F.coalesce(F.col("extra_runs"), F.lit(0)).alias("extra_runs"),
        F.coalesce(F.col("extra_type"), F.lit("None")).alias("extra_type"),
        F.coalesce(F.col("player_out"), F.lit("None")).alias("player_out"),
        F.coalesce(F.col("player_out_kind"), F.lit("None")).alias("player_out_kind"),
        (sizes[0] * sizes[1] * sizes[2]).alias("copies"),
    )


def labelled_matches(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The match fact (with its key) and the names, dates and venue attributes that its ids stand for."""
    t = dims["team_dim"]

    def label(df, id_col, name):
        return df.join(broadcast_if_small(t.select(F.col("team_id").alias(f"_{name}"), F.col("team_name").alias(name))),
                       F.col(id_col) == F.col(f"_{name}"), "left").drop(f"_{name}")

    df = fact
    for id_col, name in [("team_a_id", "team_a"), ("team_b_id", "team_b"),
                         ("toss_winner_team_id", "toss_winner"), ("winner_team_id", "winner")]:
        df = label(df, id_col, name)
    v = dims["venue_dim"].select(F.col("venue_id").alias("_v"), F.col("venue_name").alias("venue"),
                                 F.col("country").alias("venue_country"), "capacity", "flood_light")
    dd = dims["date_dim"].select(F.col("date_id").alias("_d"), F.col("full_dt").alias("event_date"))
    return df.join(broadcast_if_small(v), F.col("venue_id") == F.col("_v"), "left").join(
        broadcast_if_small(dd), F.col("date_id") == F.col("_d"), "left")


def match_scorecard(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Both sides' scores by name (fact built with ``keep_key=True``)."""
    return labelled_matches(fact, dims).select(
        *MATCH_KEY, "event_date", "team_a", "team_b", "venue", "city", "toss_winner", "toss_decision", "winner",
        F.col("total_score_by_team_a").alias("runs_a"), F.col("wicket_lost_by_team_a").alias("wickets_a"),
        F.col("total_score_by_team_b").alias("runs_b"), F.col("wicket_lost_by_team_b").alias("wickets_b"),
    )


def document_ball_totals(docs: DataFrame) -> DataFrame:
    """Balls and runs per document, read from the document itself."""
    all_balls = F.flatten(F.transform(F.coalesce(F.col("innings"), F.array()), _innings_balls))
    return docs.select(
        *MATCH_KEY, "stg_file_name", "stg_file_row_number",
        F.array_size(all_balls).cast("long").alias("balls_doc"),
        _sum_over(all_balls, lambda d: d.getField("runs").getField("total")).alias("runs_doc"),
    )


def cross_layer_reconciliation(docs: DataFrame, clean_deliveries: DataFrame, fact: DataFrame,
                               delivery_fact_rows: DataFrame) -> DataFrame:
    """Ball counts and run totals per match in documents, clean deliveries and the fact."""
    doc_id = ["stg_file_name", "stg_file_row_number"]
    doc = document_ball_totals(docs)
    clean = clean_deliveries.groupBy(*doc_id).agg(
        F.count(F.lit(1)).alias("balls_clean"), F.sum(F.col("total").cast("long")).alias("runs_clean"))
    fct = delivery_fact_rows.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("balls_fact"),
        F.sum((F.coalesce(F.col("runs"), F.lit(0)) + F.col("extra_runs")).cast("long")).alias("runs_fact"))
    keyed = fact.select(*doc_id, "match_id").join(fct, "match_id", "left").drop("match_id")
    # Layers are matched on the document's lineage, which is unique even when
    # a natural key part is missing.
    out = doc.join(clean, doc_id, "left").join(keyed, doc_id, "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    out = out.select(*MATCH_KEY, z("balls_doc").alias("balls_doc"), z("balls_clean").alias("balls_clean"),
                     z("balls_fact").alias("balls_fact"), z("runs_doc").alias("runs_doc"),
                     z("runs_clean").alias("runs_clean"), z("runs_fact").alias("runs_fact"))
    return out.withColumn(
        "agrees",
        (F.col("balls_doc") == F.col("balls_clean")) & (F.col("balls_doc") == F.col("balls_fact"))
        & (F.col("runs_doc") == F.col("runs_clean")) & (F.col("runs_doc") == F.col("runs_fact")),
    )


def innings_over_progression(docs: DataFrame) -> DataFrame:
    """Running score at the end of every over with a ball, computed inside each innings."""
    inn = docs.select(*MATCH_KEY, F.posexplode("innings").alias("_ip", "inn"))
    overs = inn.select(
        *MATCH_KEY,
        (F.col("_ip") + 1).cast("int").alias("innings_no"),
        F.transform(
            F.coalesce(F.col("inn.overs"), F.array()),
            lambda o: F.struct(
                o.getField("over").alias("over"),
                F.coalesce(F.array_size(o.getField("deliveries")), F.lit(0)).alias("n"),
                _sum_over(F.coalesce(o.getField("deliveries"), F.array()),
                          lambda d: d.getField("runs").getField("total")).alias("r"),
                _sum_over(F.coalesce(o.getField("deliveries"), F.array()),
                          lambda d: F.array_size(d.getField("wickets"))).alias("w"),
            ),
        ).alias("ov"),
    )
    # Running sums over the innings' own (short) list of overs: no shuffle.
    o = overs.select(*MATCH_KEY, "innings_no", "ov", F.posexplode("ov").alias("_p", "x")).where(F.col("x.n") > 0)
    upto = F.slice(F.col("ov"), 1, F.col("_p") + 1)
    return o.select(
        *MATCH_KEY, "innings_no",
        (F.col("x.over") + 1).cast("int").alias("over"),
        F.col("x.r").alias("over_runs"),
        F.aggregate(upto, F.lit(0).cast("long"), lambda acc, y: acc + y.getField("r")).alias("cum_runs"),
        F.aggregate(upto, F.lit(0).cast("long"), lambda acc, y: acc + y.getField("w")).alias("cum_wickets"),
    )
