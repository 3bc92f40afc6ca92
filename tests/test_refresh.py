"""Incremental refresh over a landing directory of JSON files, with restarts and replays."""

from __future__ import annotations

import os
import tempfile

import docs as D

from pyspark.sql import functions as F

from crease.schemas import VENUE_ATTRIBUTES
from crease.sources import records as RC
from crease.streaming import refresh as RF


def _land(root, name, doc, mtime):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(D.text(doc, pretty=True))
    os.utime(path, (mtime, mtime))


def _rows(spark, lay, name, cols):
    return sorted(tuple(r[c] for c in cols) for r in RF.table(spark, lay, name).collect())


def test_refresh_batches_restart_and_replay(spark):
    work = tempfile.mkdtemp(prefix="crease-refresh-")
    landing = os.path.join(work, "landing")
    lay = RF.Layout(os.path.join(work, "warehouse"))
    _land(landing, "json/2023/one.json", D.match(1, date="2023-05-01"), 1_700_000_000)
    _land(landing, "json/2023/two two.json", D.match(2, date="2023-05-03", teams=("Alpha XI", "Gamma Club")),
          1_700_000_100)
    RF.run_once(spark, RF.landed_stream(spark, landing, layout="json"), lay, feeds=True)
    teams1 = dict(_rows(spark, lay, "team_dim", ["team_name", "team_id"]))
    days1 = dict(_rows(spark, lay, "date_dim", ["full_dt", "date_id"]))
    assert set(teams1) == {"Alpha XI", "Beta Side", "Gamma Club"}

    # Second landing, after a stop: a resent match (first arrival keeps it), a
    # new team and format, and an earlier match date.
    _land(landing, "json/resend/one.json", D.match(1, date="2023-05-01", revision=2, winner="Beta Side"),
          1_700_000_200)
    _land(landing, "json/2024/three.json",
          D.match(3, date="2023-04-28", match_type="ODM", teams=("Delta Men", "Beta Side")), 1_700_000_300)
    RF.run_once(spark, RF.landed_stream(spark, landing, layout="json"), lay, feeds=True)
    # An idle run does no work and changes nothing.
    RF.run_once(spark, RF.landed_stream(spark, landing, layout="json"), lay, feeds=True)

    header = _rows(spark, lay, "match_detail_clean", ["match_type_number", "winner", "stg_file_name"])
    assert header == [(1, "NA", "json/2023/one.json"), (2, "NA", "json/2023/two two.json"),
                      (3, "NA", "json/2024/three.json")]
    teams2 = dict(_rows(spark, lay, "team_dim", ["team_name", "team_id"]))
    assert all(teams2[t] == i for t, i in teams1.items()) and "Delta Men" in teams2
    assert len(set(teams2.values())) == len(teams2)
    days2 = dict(_rows(spark, lay, "date_dim", ["full_dt", "date_id"]))
    assert all(days2[d] == i for d, i in days1.items()) and len(days2) == 6
    assert {r[0] for r in _rows(spark, lay, "match_type_dim", ["match_type"])} == {"T20", "ODM"}
    facts = RF.table(spark, lay, "match_fact")
    assert facts.count() == 3 and facts.select("match_id").distinct().count() == 3
    assert RF.table(spark, lay, "delivery_fact").count() == 9
    rejects = RF.table(spark, lay, "rejects").collect()
    assert [(r["stg_file_name"], r["reason"]) for r in rejects] == [("json/resend/one.json", "duplicate_match")]
    feeds = RF.feed_rows(spark, lay)
    assert feeds.count() == 3 * 4 and feeds.select("consumer", "stg_file_name").distinct().count() == 12

    # Replaying the last batch writes the same rows and ids.
    before = _rows(spark, lay, "player_dim", ["player_id", "team_id", "player_name"])
    last = RF.complete_batches(spark, lay) - 1
    batch = spark.read.parquet(lay.records).where("stg_file_name like 'json/2024/%' or stg_file_name like 'json/resend/%'")
    RF.process_batch(spark, lay, batch, last)
    assert _rows(spark, lay, "player_dim", ["player_id", "team_id", "player_name"]) == before
    assert RF.table(spark, lay, "match_fact").count() == 3


def test_continuous_refresh_on_a_timer(spark):
    work = tempfile.mkdtemp(prefix="crease-timer-")
    landing = os.path.join(work, "landing")
    lay = RF.Layout(os.path.join(work, "warehouse"))
    _land(landing, "json/a.json", D.match(7, date="2023-06-01"), 1_700_000_000)
    grounds = spark.createDataFrame([(" green park", None, "Farland", 900)],
                                    "venue_name string, city string, country string, capacity long")
    for name, kind in VENUE_ATTRIBUTES:
        column = "latitude" if name == "lattitude" else name
        if column not in grounds.columns:
            grounds = grounds.withColumn(column, F.lit(None).cast(kind))
    queries = RF.run_continuously(spark, RF.landed_stream(spark, landing, layout="json"), lay, every="1 second",
                                  grounds=grounds)
    ingest, refresh, *feeds = queries
    try:
        ingest.processAllAvailable()
        refresh.processAllAvailable()
        _land(landing, "json/b.json", D.match(8, date="2023-06-02"), 1_700_000_100)
        ingest.processAllAvailable()
        refresh.processAllAvailable()
        for feed in feeds:
            feed.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert _rows(spark, lay, "match_detail_clean", ["match_type_number"]) == [(7,), (8,)]
    assert RF.table(spark, lay, "match_fact").count() == 2
    assert RF.feed_rows(spark, lay).count() == 2 * 3
    assert [(r.match_type_number, r.venue_country, r.capacity, r.balls, r.runs_a, r.runs_b)
            for r in RF.scorecards(spark, lay).orderBy("match_type_number").collect()] == [
        (7, "Farland", 900, 3, 5, 6), (8, "Farland", 900, 3, 5, 6)]


def test_merged_ranges_cover_every_batch():
    for end in [0, 1, 15, 16, 17, 255, 256, 4097]:
        ranges = RF.merged_ranges(end)
        assert [b for r in ranges for b in range(*r)] == list(range(end)) and len(ranges) <= 46


def test_merging_changes_no_row_and_no_id(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(RF, "MERGE_EVERY", 2)
    lay = RF.Layout(str(tmp_path))
    docs = [D.match(1), D.match(2, teams=("Alpha XI", "Gamma Club")), "no match", D.match(1, revision=2), D.match(3)]
    before = None
    for number, doc in enumerate(docs):
        files = D.landed(spark, [(f"{number}.json", D.text(doc), D.at(number + 1))])
        RF.process_batch(spark, lay, RC.classified_records(files).select(*RF.RECORD_COLUMNS), number)
        assert RF.complete_batches(spark, lay) == number + 1
        teams = _rows(spark, lay, "team_dim", ["team_id", "team_name"])
        assert before is None or set(before) <= set(teams)
        before = teams
    assert RF.merged_ranges(5) == [(0, 4), (4, 5)]
    for name in RF.MERGED:
        single = RF._read_ranges(spark, lay, name, [(i, i + 1) for i in range(5)])
        assert sorted(map(str, RF.table(spark, lay, name).collect())) == sorted(map(str, single.collect()))
    assert _rows(spark, lay, "match_fact", ["match_id", "match_type_number"]) == [(1, 1), (2, 2), (3, 3)]


def _apply(spark, lay, numbered_docs, rule="revision"):
    for number, docs in numbered_docs:
        files = D.landed(spark, [(f"{name}.json", D.text(doc), D.at(day)) for name, doc, day in docs])
        RF.process_batch(spark, lay, RC.classified_records(files).select(*RF.RECORD_COLUMNS), number, rule=rule)


def test_revisions_replace_earlier_versions_in_any_order(spark, tmp_path):
    short = [D.innings("Alpha XI", [[D.ball(bat=2)]])]
    first = ("first", D.match(1), 1)
    third = ("third", D.match(1, revision=3, winner="Alpha XI", innings_list=short * 2,
                              players={"Alpha XI": ["A1", "A9"], "Beta Side": ["B1"]}), 3)
    resent = ("resent", D.match(1, revision=3, winner="Beta Side"), 4)
    other = ("other", D.match(2), 5)
    key = ("T20", "male")
    expected = [(*key, 1, 3, "third.json", "Alpha XI", 2, 4, 0, 0, 0), (*key, 2, 1, "other.json", None, 3, 5, 0, 6, 0)]
    for place, batches in {"rising": [[first, other], [third, resent]], "falling": [[resent], [third, other, first]]}.items():
        lay = RF.Layout(str(tmp_path / place))
        _apply(spark, lay, enumerate(batches))
        assert sorted(map(tuple, RF.match_versions(spark, lay).collect())) == expected, place
        assert sorted(r.match_id for r in RF.table(spark, lay, "match_fact").collect()) == [1, 2]
        assert RF.table(spark, lay, "delivery_clean_tbl").count() == 5
        # Replaced documents are listed with their lineage, each once.
        assert _rows(spark, lay, "rejects", ["stg_file_name"]) == [("first.json",), ("resent.json",)]
    players = _rows(spark, lay, "player_dim", ["team_id", "player_name", "player_id"])
    # A replayed batch changes nothing.
    _apply(spark, lay, [(1, batches[1])])
    assert sorted(map(tuple, RF.match_versions(spark, lay).collect())) == expected
    assert _rows(spark, lay, "player_dim", ["team_id", "player_name", "player_id"]) == players


def test_a_batch_reads_only_the_buckets_of_its_matches(spark, tmp_path):
    lay = RF.Layout(str(tmp_path))
    columns = "match_type string, gender string, match_type_number long, revision int, stg_file_name string"
    for batch in range(4):
        known = spark.createDataFrame([("T20", "male", 100 * batch + i, 1, f"{batch}.json") for i in range(100)]
                                      + [("T20", "male", -1, batch, f"{batch}.json")], columns)
        RF.index_matches(known.select(
            "*", F.lit(1).alias("stg_file_row_number"), F.lit("x").alias("stg_file_hashkey"), F.current_timestamp().alias("stg_modified_ts"),
            F.col("match_type_number").alias("match_id"), F.lit(batch).alias("version")), lay, batch, batch + 1)
    keys = spark.createDataFrame([("T20", "male", -1), ("T20", "male", 250), ("T20", "male", 9999)],
                                 "match_type string, gender string, match_type_number long")
    found = RF.known_matches(spark, lay, keys, 4)
    assert sorted((r.match_type_number, r.revision) for r in found.collect()) == [(-1, 3), (250, 1)]
    # Three matches: at most three buckets, whatever the number of matches known.
    assert len({f.split("/range=")[0] for f in found.inputFiles()}) <= 3


def test_files_of_one_landing_table_are_parsed_by_several_tasks(spark):
    work = tempfile.mkdtemp(prefix="crease-refresh-")
    lay = RF.Layout(os.path.join(work, "warehouse"))
    D.landed(spark, [(f"json/{i}.json", D.text(D.match(i)), D.at(1)) for i in range(40)]).coalesce(1).write.parquet(f"{work}/landing")
    RF.start_ingest(spark, RF.landed_stream(spark, f"{work}/landing"), lay).awaitTermination()
    raw = RF.raw_table(spark, lay)
    assert sorted(r.stg_file_name for r in raw.select("stg_file_name").collect()) == sorted(f"json/{i}.json" for i in range(40))
    written = raw.select(F.input_file_name().alias("part")).distinct().count()
    assert written > 1 or spark.sparkContext.defaultParallelism == 1


def test_index_of_matches_is_written_by_several_tasks(spark):
    lay = RF.Layout(tempfile.mkdtemp(prefix="crease-refresh-"))
    matches = spark.range(200).selectExpr(
        "'T20' as match_type", "'male' as gender", "id as match_type_number", "1 as revision",
        "timestamp'2024-01-01' as stg_modified_ts", "cast(id as string) as stg_file_name", "1L as stg_file_row_number",
        "'' as stg_file_hashkey", "id as match_id", "0L as version")
    RF.index_matches(matches, lay, 0, 1)
    written = spark.read.parquet(lay.table("match_index"))
    assert written.count() == 200
    # A part file is named after the task that wrote it.
    tasks = {os.path.basename(f)[:10] for f in written.inputFiles()}
    assert len(tasks) > 1 or spark.sparkContext.defaultParallelism == 1
