"""Edge cases on small invented documents: ingest, clean layer, dimensions, facts."""

from __future__ import annotations

import datetime as dt

import docs as D
import pytest
from pyspark.sql import functions as F

from crease import schemas as SC
from crease.plans import chases as CH
from crease.plans import clean as C
from crease.plans import dimensions as DM
from crease.plans import facts as FT
from crease.plans import warehouse as WH
from crease.plans.documents import resolve_matches, typed_documents, winning_documents
from crease.sources import records as RC


def _raw_docs(files):
    return typed_documents(RC.raw_rows(files))


def test_records_rejects_and_lineage(spark):
    # Broken files (truncated, byte-order mark, repeated key, ...) are made up for the test.
    good = D.text(D.match(1))
    files = D.landed(spark, [
        ("a/two docs.json", "[" + D.text(D.match(2)) + ",\n" + D.text(D.match(3)) + "]", D.at(1)),
        ("a/empty.json", "[]", D.at(1)),
        ("a/trunc.json", good[:-5], D.at(1)),
        ("a/noinnings.json", D.text({"meta": {}, "info": {}}), D.at(1)),
        ("a/dup.json", '{"meta": {}, "info": {"venue": "X", "venue": "Y"}, "innings": []}', D.at(1)),
        ("a/bom.json", "﻿" + good, D.at(1)),
        ("a/zero.json", "", D.at(1)),
        ("a/text.json", "not json at all\n", D.at(1)),
        ("a/two objects.json", good + "\n" + good, D.at(1)),
        ("a/scalar.json", "[1, " + good + "]", D.at(1)),
        ("a/ok.json", D.text(D.match(1), pretty=True), D.at(2)),
    ])
    scan = {r["file_path"]: (r["valid"], r["top_kind"], r["element_count"]) for r in RC.json_scan(files).collect()}
    assert scan["a/two docs.json"] == (True, "array", 2)
    assert scan["a/empty.json"] == (True, "array", 0)
    assert scan["a/ok.json"] == (True, "object", 1)
    for bad in ["a/trunc.json", "a/dup.json", "a/bom.json", "a/zero.json", "a/text.json", "a/two objects.json"]:
        assert scan[bad] == (False, None, None), bad
    rejects = {(r["file_path"], r["record_no"], r["reason"]) for r in RC.load_rejects(files).collect()}
    assert rejects == {
        ("a/trunc.json", None, "invalid_json"), ("a/dup.json", None, "invalid_json"),
        ("a/bom.json", None, "invalid_json"), ("a/zero.json", None, "invalid_json"),
        ("a/text.json", None, "invalid_json"), ("a/two objects.json", None, "invalid_json"),
        ("a/noinnings.json", 1, "missing_root"), ("a/scalar.json", 1, "not_object"),
    }
    raw = RC.raw_rows(files).collect()
    assert sorted((r["stg_file_name"], r["stg_file_row_number"]) for r in raw) == [
        ("a/ok.json", 1), ("a/scalar.json", 2), ("a/two docs.json", 1), ("a/two docs.json", 2)]
    hashes = {r["stg_file_name"]: r["stg_file_hashkey"] for r in raw}
    import hashlib
    assert hashes["a/ok.json"] == hashlib.md5(D.text(D.match(1), pretty=True).encode()).hexdigest()


def test_null_tokens_and_city(spark):
    docs = [D.match(i, city=c, venue="Hill Oval") for i, c in [(1, ""), (2, "null"), (3, None), (4, ...), (5, "\\n")]]
    docs.append(D.match(6, city="Southvale", venue="Hill Oval"))
    files = D.landed(spark, [(f"f{i}.json", D.text(d), D.at(1)) for i, d in enumerate(docs)])
    header = C.match_header(_raw_docs(files)).collect()
    assert sorted((r["match_type_number"], r["city"]) for r in header) == [
        (1, None), (2, None), (3, None), (4, None), (5, None), (6, "Southvale")]
    venues = {(r["venue_name"], r["city"]) for r in DM.venue_dim(_raw_docs(files)).collect()}
    assert venues == {("Hill Oval", "NA"), ("Hill Oval", "Southvale")}
    tokens = RC.file_records(files, null_tokens=False)
    from crease.functions.tokens import null_token_paths
    found = {(r["file_path"], r["json_path"], r["token"]) for r in null_token_paths(tokens).collect()}
    assert ("f0.json", "$.info.city", "") in found and ("f1.json", "$.info.city", "null") in found
    assert ("f4.json", "$.info.city", "\\n") in found and not any(p == "f2.json" for p, _, _ in found)


def test_header_rules(spark):
    docs = [
        D.match(1, event={"name": "Cup", "match_number": 7}, winner="Alpha XI"),
        D.match(2, event={"name": "Cup", "stage": "Final"}, result="tie"),
        D.match(3, event={"name": "Cup", "match_number": 3, "stage": "Semi"}, result="no result"),
        D.match(4, event={"name": "Cup"}, result="draw", toss=("Beta Side", "FIELD")),
        D.match(5, event={"name": "Cup"}),
    ]
    files = D.landed(spark, [(f"f{i}.json", D.text(d), D.at(1)) for i, d in enumerate(docs)])
    got = {r["match_type_number"]: r for r in C.match_header(_raw_docs(files)).collect()}
    assert [got[i]["match_stage"] for i in range(1, 6)] == ["7", "Final", "3", "NA", "NA"]
    assert [got[i]["match_result"] for i in range(1, 6)] == ["Result Declared", "Tie", "No Result", "draw", None]
    assert [got[i]["winner"] for i in range(1, 6)] == ["Alpha XI", "NA", "NA", "NA", "NA"]
    assert got[4]["toss_decision"] == "Field" and got[1]["toss_decision"] == "Bat"


def test_officials_missing(spark):
    docs = [D.match(1, officials={"umpires": ["Only Ump"]}), D.match(2, officials=...)]
    files = D.landed(spark, [(f"f{i}.json", D.text(d), D.at(1)) for i, d in enumerate(docs)])
    got = {r["match_type_number"]: tuple(r)[3:] for r in C.match_officials(_raw_docs(files)).collect()}
    assert got == {1: (None, None, None, "Only Ump", None), 2: (None, None, None, None, None)}
    refs = DM.referee_dim(_raw_docs(files)).collect()
    assert {(r["referee_name"], r["referee_type"]) for r in refs} == {("Only Ump", "umpire"), ("Unknown", "unknown")}


def test_two_extras_two_wickets(spark):
    w = [{"player_out": "A1", "kind": "run out", "fielders": [{"name": "B2"}]},
         {"player_out": "A2", "kind": "retired hurt"}]
    odd = D.ball(bat=0, extras={"wides": 1, "noballs": 1}, wickets=w)
    inns = [D.innings("Alpha XI", [[odd, D.ball(bat=4)]])]
    files = D.landed(spark, [("f.json", D.text(D.match(1, innings_list=inns)), D.at(1))])
    docs = _raw_docs(files)
    assert len(C.delivery_flat_reference(docs).collect()) == 5
    clean = C.delivery_detail(docs).collect()
    assert len(clean) == 2 and clean[0]["extras_by_kind"] == {"wides": 1, "noballs": 1}
    dims = _dims(docs)
    fact = FT.delivery_fact(FT.with_match_ids(docs), dims).orderBy("ball_no").collect()
    assert (fact[0]["extra_type"], fact[0]["player_out"], fact[0]["player_out_kind"]) == (
        "noballs,wides", "A1,A2", "retired hurt,run out")
    assert (fact[1]["extra_type"], fact[1]["player_out"]) == ("None", "None")
    m = FT.match_fact(FT.with_match_ids(docs), dims).collect()[0]
    assert (m["bowls_played_by_team_a"], m["extra_bowls_played_by_team_a"], m["wicket_lost_by_team_a"]) == (1, 1, 2)
    assert (m["fours_by_team_a"], m["total_score_by_team_a"], m["extra_runs_scored_by_team_a"]) == (1, 6, 2)
    # Side b did not bat: zeros, not NULL.
    assert (m["total_score_by_team_b"], m["overs_played_by_team_b"], m["bowls_played_by_team_b"]) == (0, 0, 0)


def _dims(docs):
    teams = DM.team_dim(docs)
    return {"team_dim": teams, "player_dim": DM.player_dim(docs, teams), "venue_dim": DM.venue_dim(docs),
            "match_type_dim": DM.match_type_dim(docs), "date_dim": DM.date_dim(docs),
            "referee_dim": DM.referee_dim(docs)}


def test_player_in_two_squads_and_pooled_innings(spark):
    players = {"Alpha XI": ["A1", "Shared Name"], "Beta Side": ["B1", "Shared Name"]}
    inns = [D.innings("Alpha XI", [[D.ball("Shared Name", "B1", "A1", bat=2)]]),
            D.innings("Beta Side", [[D.ball("B1", "Shared Name", "Shared Name", bat=1)]]),
            D.innings("Alpha XI", [[D.ball("A1", "B1", "Shared Name", bat=3)], [D.ball("A1", "B1", "Shared Name")]])]
    files = D.landed(spark, [("f.json", D.text(D.match(1, players=players, innings_list=inns, match_type="Test")),
                              D.at(1))])
    docs = _raw_docs(files)
    dims = _dims(docs)
    pd_rows = dims["player_dim"].collect()
    assert sorted(r["player_name"] for r in pd_rows) == ["A1", "B1", "Shared Name", "Shared Name"]
    fact = FT.delivery_fact(FT.with_match_ids(docs), dims).collect()
    assert len(fact) == 4 and all(r["batter_id"] is not None and r["bowler_id"] is not None for r in fact)
    ref = FT.delivery_fact_reference(C.delivery_flat_reference(docs), dims).collect()
    # Each ball names the player of both squads once, who has two ids.
    assert len(ref) == 4 and [r["copies"] for r in ref] == [2, 4, 2, 2]
    m = FT.match_fact(FT.with_match_ids(docs), dims).collect()[0]
    assert m["total_score_by_team_a"] == 5 and m["overs_played_by_team_a"] == 3


def test_revisions_and_match_keys(spark):
    files = D.landed(spark, [
        ("x/1.json", D.text(D.match(10, match_type="T20")), D.at(1)),
        ("x/2.json", D.text(D.match(10, match_type="ODI")), D.at(1)),
        ("x/resend/1.json", D.text(D.match(10, match_type="T20")), D.at(3)),
        ("x/3.json", D.text(D.match(10, match_type="T20", revision=2, winner="Beta Side")), D.at(2)),
        ("x/4.json", D.text(D.match(None, match_type="T20")), D.at(1)),
        ("x/5.json", D.text(D.match(None, match_type="T20")), D.at(1)),
    ])
    docs = _raw_docs(files)
    res = {(r["stg_file_name"]): r["is_winner"] for r in resolve_matches(docs).collect()}
    assert res == {"x/1.json": False, "x/2.json": True, "x/resend/1.json": False, "x/3.json": True,
                   "x/4.json": True, "x/5.json": True}
    arrival = {r["stg_file_name"] for r in winning_documents(docs, "arrival").collect()}
    assert arrival == {"x/1.json", "x/2.json", "x/4.json", "x/5.json"}


def test_calendar(spark):
    docs = [D.match(1, date="2024-02-24"), D.match(2, date="2024-03-01"), D.match(3, date="2023-12-31")]
    files = D.landed(spark, [(f"f{i}.json", D.text(d), D.at(1)) for i, d in enumerate(docs)])
    days = {r["full_dt"]: r for r in DM.date_dim(_raw_docs(files)).collect()}
    assert len(days) == (dt.date(2024, 3, 1) - dt.date(2023, 12, 31)).days + 1
    sat, sun, leap, eoy = (days[dt.date(2024, 2, 24)], days[dt.date(2024, 2, 25)], days[dt.date(2024, 2, 29)],
                           days[dt.date(2023, 12, 31)])
    assert (sat["dayofweek"], sat["dayofweekname"], sat["isweekend"]) == (6, "Sat", True)
    assert (sun["dayofweek"], sun["dayofweekname"], sun["isweekend"]) == (7, "Sun", True)
    assert leap["dayofyear"] == 60 and eoy["dayofyear"] == 365 and eoy["date_id"] == 1 and eoy["quarter"] == 4


def test_team_ids_in_name_order(spark):
    docs = [D.match(1, teams=("Zeta", "alpha")), D.match(2, teams=("Beta Two", "Zeta"))]
    files = D.landed(spark, [(f"f{i}.json", D.text(d), D.at(1)) for i, d in enumerate(docs)])
    got = [(r["team_id"], r["team_name"]) for r in DM.team_dim(_raw_docs(files)).orderBy("team_id").collect()]
    assert got == [(1, "Beta Two"), (2, "Zeta"), (3, "alpha")]


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    from crease.operators.keys import dense_ids
    keys = spark.range(0, 5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"))
    a = {r["k"]: r["id"] for r in dense_ids(keys.repartition(3), ["k"], "id").collect()}
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        b = {r["k"]: r["id"] for r in dense_ids(keys.repartition(11), ["k"], "id").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert a == b and sorted(a.values()) == list(range(1, 5001))


def test_raw_load_twice_adds_nothing(spark, tmp_path):
    from crease.plans import warehouse as WH
    files = D.landed(spark, [("r/1.json", D.text(D.match(1)), D.at(1)), ("r/bad.json", "{", D.at(1)),
                             ("r/2.json", "[" + D.text(D.match(2)) + "]", D.at(2))])
    root = str(tmp_path / "wh")
    first = WH.load_raw(spark, files, root)
    assert first.raw().count() == 2 and first.rejects().count() == 1
    again = WH.load_raw(spark, files, root)
    assert again.raw().count() == 2 and again.rejects().count() == 1
    more = D.landed(spark, [("r/3.json", D.text(D.match(3)), D.at(3))])
    assert WH.load_raw(spark, more, root).raw().count() == 3


def test_json_lines_layout(spark):
    # Two documents back to back, one per line, plus a broken line: made up for the test.
    text = D.text(D.match(1)) + "\n\n" + D.text(D.match(2)) + "\n{broken\n"
    files = D.landed(spark, [("l/batch.jsonl", text, D.at(1))])
    assert RC.raw_rows(files).count() == 0
    got = {(r["stg_file_row_number"], r["reason"]) for r in RC.classified_records(files, layout="lines").collect()}
    assert got == {(1, None), (2, None), (3, "invalid_json")}
    assert [r["stg_file_row_number"] for r in RC.raw_rows(files, layout="lines").orderBy("stg_file_row_number").collect()] == [1, 2]


def test_star_build_from_json_folder(spark, tmp_path):
    from crease.plans import warehouse as WH
    from crease.sources import landing as LD
    folder = tmp_path / "landing" / "json"
    folder.mkdir(parents=True)
    (folder / "one match.json").write_text(D.text(D.match(1), pretty=True), encoding="utf-8")
    (folder / "two.json").write_text("[" + D.text(D.match(2)) + "]", encoding="utf-8")
    files = LD.read_landed_dir(spark, str(tmp_path / "landing"))
    assert sorted(r["file_path"] for r in files.collect()) == ["json/one match.json", "json/two.json"]
    wh = WH.star_build(spark, files, str(tmp_path / "wh"))
    counts = {r["table_name"]: r["row_count"] for r in wh.row_counts(spark, WH.STAR_TABLES).collect()}
    assert counts["raw"] == 2 and counts["match_fact"] == 2 and counts["delivery_fact"] == 6


def test_a_file_larger_than_one_variant_loads_whole(spark, tmp_path):
    # An array of 150 MB, made up in Spark, of records that are small each.
    record = F.concat(F.lit('{"meta": {}, "info": {"venue": "'), F.repeat(F.lit("y"), F.col("size")), F.lit('"}, "innings": []}'))
    content = F.concat(F.lit("["), F.array_join(F.array_repeat(record, 150), ", "), F.lit("]\n"))
    spark.range(1).withColumn("size", (F.col("id") + 1_000_000).cast("int")).select(
        F.lit("big.json").alias("file_path"), F.lit(D.at(1)).alias("modified_ts"), content.alias("content")
    ).write.parquet(str(tmp_path / "big"))
    files = spark.read.parquet(str(tmp_path / "big"))
    assert tuple(RC.json_scan(files).first()) == ("big.json", True, "array", 150)
    assert RC.raw_rows(files).select("stg_file_row_number").distinct().count() == 150


def test_strict_arrays(spark):
    # Broken texts are made up for the test.
    texts = {"[]": 0, " [ ] ": 0, "[1, null, \"x\"]": 3, "[[1], {}]": 2, "3": 1, '{"a": [1]}': 1,
             "[1] [2]": None, "[1] x": None, "[1,]": None, "[1": None, "1, 2": None, "[NaN]": None, "['a']": None,
             '[{"a": 1, "a": 2}]': None, "": None, "]": None}
    files = D.landed(spark, [(t, t, D.at(1)) for t in texts])
    assert {r["file_path"]: r["element_count"] for r in RC.json_scan(files).collect()} == texts


def test_escaped_null_tokens_are_null(spark):
    spelled = ['"\\u006eull"', '"null"', '""', '"nu\\u006c\\u006C"', '"\\\\n"', '"\\u005cn"', '"nullx"', '"\\n"']
    files = D.landed(spark, [("f.json", '{"a": [' + ", ".join(spelled) + "]}", D.at(1))])
    got = RC.strip_outer_array(files).select(F.to_json("record")).first()[0]
    assert got == '{"a":[null,null,null,null,null,null,"nullx","\\n"]}'


def test_fielders_keep_all_members(spark):
    wicket = {"player_out": "A1", "kind": "caught", "fielders": [{"name": "B2", "substitute": True}]}
    inns = [D.innings("Alpha XI", [[D.ball(wickets=[wicket])]])]
    docs = _raw_docs(D.landed(spark, [("f.json", D.text(D.match(1, innings_list=inns)), D.at(1))]))
    flat = C.delivery_flat_reference(docs).select(F.to_json("player_out_fielders")).first()[0]
    assert flat == '[{"name":"B2","substitute":true}]'
    assert C.wicket_events(docs).first()["fielders"] == ["B2"]


def test_rejects_are_replaced_and_readable_when_empty(spark, tmp_path):
    from crease.plans import warehouse as WH
    empty = D.landed(spark, [("e.json", "[]", D.at(1))])
    first = WH.load_raw(spark, empty, str(tmp_path / "empty"))
    assert first.raw().count() == 0 and first.rejects().count() == 0
    assert spark.read.parquet(first.wh.path("loaded_files")).count() == 1
    WH.load_raw(spark, empty, str(tmp_path / "empty"))
    assert spark.read.parquet(first.wh.path("loaded_files")).count() == 1

    resent = D.landed(spark, [("1.json", D.text(D.match(1)), D.at(1)), ("2.json", D.text(D.match(1, revision=2)), D.at(2))])
    for files, lost in ((resent, 1), (resent, 1)):
        load = WH.load_raw(spark, files, str(tmp_path / "wh"))
        WH.quarantine_superseded(spark, load.wh, typed_documents(load.raw()))
        assert load.rejects().count() == lost
    single = WH.load_raw(spark, D.landed(spark, [("1.json", D.text(D.match(1)), D.at(1))]), str(tmp_path / "one"))
    WH.quarantine_superseded(spark, single.wh, typed_documents(single.raw()))
    assert single.rejects().count() == 0


def test_a_failed_build_leaves_the_release_in_use(spark, tmp_path):
    root = str(tmp_path / "wh")
    one = D.landed(spark, [("1.json", D.text(D.match(1)), D.at(1))])
    wh = WH.star_build(spark, one, root, checked=True)
    before = sorted(map(tuple, wh.read(spark, "team_dim").collect()))

    def breaks(value: int) -> int:
        raise RuntimeError("made to fail")

    failing = wh.read(spark, "team_dim").select(F.udf(breaks, "long")("team_id").alias("team_id"), "team_name")
    with pytest.raises(Exception, match="made to fail"):
        with wh.build(spark):
            wh.write(wh.read(spark, "venue_dim").limit(0), "venue_dim")
            wh.write(failing, "team_dim")
    for reader in (wh, WH.Warehouse(root)):
        assert sorted(map(tuple, reader.read(spark, "team_dim").collect())) == before
        assert reader.read(spark, "venue_dim").count() == 1 and reader.releases(spark) == [1]


def test_releases_switch_together_and_back(spark, tmp_path):
    root = str(tmp_path / "wh")
    files = [("1.json", D.text(D.match(1)), D.at(1)), ("2.json", D.text(D.match(2, teams=("Alpha XI", "Gamma"))), D.at(2))]
    WH.star_build(spark, D.landed(spark, files[:1]), root, checked=True)
    short = D.match(1, revision=2, innings_list=[D.innings("Alpha XI", [[D.ball()]])])
    wh = WH.star_build(spark, D.landed(spark, [*files, ("3.json", D.text(short), D.at(3))]), root, checked=True)
    got = {r[0]: tuple(r)[1:] for r in WH.release_changes(spark, wh, 1, 2).collect()}
    assert got == {"match_fact": (1, 2, 1, 0), "delivery_fact": (3, 4, 3, 2), "team_dim": (2, 3, 1, 0),
                   "player_dim": (6, 9, 3, 0), "venue_dim": (1, 1, 0, 0), "match_type_dim": (1, 1, 0, 0), "date_dim": (1, 1, 0, 0)}
    assert wh.go_back(spark, 1) == 3
    assert wh.read(spark, "match_fact").count() == 1 and wh.read(spark, "match_fact", 2).count() == 2


def test_a_build_with_broken_keys_is_not_released(spark):
    tables = {"team_dim": spark.createDataFrame([(1, "A"), (1, "B")], "team_id long, team_name string")}
    with pytest.raises(ValueError, match="team_dim"):
        WH.require_sound_keys({**{t: spark.createDataFrame([], _star_schema(t)) for t in WH.STAR_TABLES[4:]}, **tables})


def _star_schema(table):
    return getattr(SC, table.upper())


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))


def test_an_over_without_deliveries_loses_no_chase(spark):
    chase = D.innings("Beta Side", [[D.ball("B1", "A1", "B2", bat=6), D.ball("B1", "A1", "B2")]])
    chase["overs"].append({"over": 1})
    chase["target"] = {"overs": 20, "runs": 6}
    doc = D.match(1, winner="Beta Side", innings_list=[D.innings("Alpha XI", [[D.ball(bat=5)]]), chase])
    docs = _raw_docs(D.landed(spark, [("1.json", D.text(doc), D.at(1))]))
    assert [r.runs_needed for r in CH.chase_balls(docs).orderBy("ball_no").collect()] == [6, 0]


def test_a_match_without_a_venue_keeps_its_city(spark):
    wicket = {"player_out": "A1", "kind": "caught", "fielders": [{"name": "B2"}]}
    doc = D.match(1, venue=None, innings_list=[D.innings("Alpha XI", [[D.ball(wickets=[wicket])]])])
    docs = _raw_docs(D.landed(spark, [("1.json", D.text(doc), D.at(1))]))
    teams = DM.team_dim(docs)
    dims = {"team_dim": teams, "player_dim": DM.player_dim(docs, teams), "venue_dim": DM.venue_dim(docs), "referee_dim": DM.referee_dim(docs),
            "match_type_dim": DM.match_type_dim(docs), "date_dim": DM.date_dim(docs)}
    keyed = FT.with_match_ids(docs)
    card = FT.match_scorecard(FT.match_fact(keyed, dims, keep_key=True), dims).first()
    assert (card.venue, card.city) == (None, "Northtown")
    ball, names = FT.delivery_fact(keyed, dims).first(), {r.player_id: r.player_name for r in dims["player_dim"].collect()}
    assert [names[i] for i in (ball.batter_id, ball.non_striker_id, ball.bowler_id)] == ["A1", "A2", "B1"]
    assert C.delivery_detail(docs).schema["wickets"].dataType.simpleString() == (
        "array<struct<player_out:string,kind:string,fielders:array<struct<name:string>>>>")


def test_names_of_a_match_are_looked_up_in_one_broadcast(spark):
    docs = _raw_docs(D.landed(spark, [("f.json", D.text(D.match(1)), D.at(1))]))
    keyed, dims = FT.with_match_ids(docs), _dims(docs)
    plan = FT.match_fact(keyed.localCheckpoint(), {name: d.localCheckpoint() for name, d in dims.items()})
    assert plan._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange") <= 2
    row, teams = plan.first(), {r["team_name"]: r["team_id"] for r in dims["team_dim"].collect()}
    assert (row["team_a_id"], row["team_b_id"]) == (teams["Alpha XI"], teams["Beta Side"])
