"""Every job compared with the plain-Python model on the landing tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import model as M
from crease import jobs


def rows(df, cols=None):
    cols = cols or df.columns
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(_norm(r[c]) for c in cols))
    return Counter(out)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


@pytest.fixture(scope="module")
def files(tables_dir):
    return M.read_files(tables_dir)


@pytest.fixture(scope="module")
def win(files):
    return M.winners(files)


def test_json_scan(spark, tables_dir, files):
    exp = Counter()
    for f in files:
        try:
            v = M.strict_load(f["content"])
            kind = "array" if isinstance(v, list) else "object" if isinstance(v, dict) else "other"
            exp[(f["file_path"], True, kind, len(v) if isinstance(v, list) else 1)] += 1
        except M.Invalid:
            exp[(f["file_path"], False, None, None)] += 1
    assert rows(jobs.json_scan(spark, tables_dir)) == exp


def test_file_lineage(spark, tables_dir, files):
    exp = Counter((f["file_path"], n, M.md5(f["content"]), f["modified_ts"].replace(tzinfo=None))
                  for f, n, v, ok in M.records(files) if ok)
    assert rows(jobs.file_lineage(spark, tables_dir)) == exp


def test_load_rejects(spark, tables_dir, files):
    exp = Counter()
    for r in M.records(files):
        why = M.reason(r)
        if why:
            f, n, _, _ = r
            exp[(f["file_path"], None if why == "invalid_json" else n, why, f["modified_ts"].replace(tzinfo=None))] += 1
    assert rows(jobs.load_rejects(spark, tables_dir)) == exp


def test_raw_load(spark, tables_dir, files):
    got = jobs.raw_load(spark, tables_dir)
    exp = Counter((f["file_path"], n) for f, n, _, _ in M.accepted(files))
    assert rows(got, ["stg_file_name", "stg_file_row_number"]) == exp
    # Roots are kept whole, with null tokens as JSON null.
    by_id = {(f["file_path"], n): d for f, n, d, _ in M.accepted(files)}
    for r in got.selectExpr("stg_file_name", "stg_file_row_number", "to_json(info) info").collect():
        assert json.loads(r["info"]) == by_id[(r["stg_file_name"], r["stg_file_row_number"])]["info"]


def test_revision_resolve(spark, tables_dir, files, win):
    won = {(f["file_path"], n) for f, n, _, _ in win}
    exp = Counter()
    for f, n, d, _ in M.accepted(files):
        k = M.key_of(d)
        exp[(*k, f["file_path"], n, M._int(d["meta"].get("revision")), (f["file_path"], n) in won)] += 1
    assert rows(jobs.match_revision_resolve(spark, tables_dir)) == exp


def test_match_detail(spark, tables_dir, win):
    got = jobs.match_detail(spark, tables_dir)
    cols = [c for c in got.columns if c != "stg_modified_ts"]
    exp = Counter(tuple(M.header(w)[c] for c in cols) for w in win)
    assert rows(got, cols) == exp


def test_player_roster(spark, tables_dir, win):
    exp = Counter()
    for f, n, d, _ in win:
        for team, names in M.obj(d["info"].get("players")).items():
            for p in M.lst(names):
                exp[(*M.key_of(d), team, p, f["file_path"], n)] += 1
    got = jobs.player_roster(spark, tables_dir)
    assert rows(got, ["match_type", "gender", "match_type_number", "country", "player_name", "stg_file_name",
                      "stg_file_row_number"]) == exp


def test_delivery_detail(spark, tables_dir, win):
    exp = Counter()
    for _, _, d, _ in win:
        for inn, over, ball, team, b in M.balls(d):
            exp[(*M.key_of(d), inn, over, ball, team, M.other(d["info"], team), b.get("batter"), b.get("bowler"),
                 b.get("non_striker"), M.runs(b, "batter"), M.runs(b, "extras"), M.runs(b, "total"))] += 1
    got = jobs.delivery_detail(spark, tables_dir)
    assert rows(got, got.columns[:14]) == exp


def test_match_officials(spark, tables_dir, win):
    exp = Counter()
    for _, _, d, _ in win:
        o = M.obj(d["info"].get("officials"))
        exp[(*M.key_of(d), M.get(o.get("match_referees"), 0), M.get(o.get("reserve_umpires"), 0),
             M.get(o.get("tv_umpires"), 0), M.get(o.get("umpires"), 0), M.get(o.get("umpires"), 1))] += 1
    assert rows(jobs.match_officials(spark, tables_dir)) == exp


def test_wicket_events(spark, tables_dir, win):
    exp = Counter()
    for _, _, d, _ in win:
        for inn, over, ball, team, b in M.balls(d):
            for i, w in enumerate(M.wickets(b) or []):
                exp[(*M.key_of(d), inn, over, ball, i + 1, team, w.get("player_out"), w.get("kind"), b.get("bowler"),
                     tuple(x.get("name") for x in M.lst(w.get("fielders"))))] += 1
    assert rows(jobs.wicket_events(spark, tables_dir)) == exp


def test_innings_summary(spark, tables_dir, win):
    exp = Counter()
    for _, _, d, _ in win:
        for i, inn in enumerate(M.lst(d.get("innings"))):
            bs = [b for o in M.lst(inn.get("overs")) for b in M.lst(M.obj(o).get("deliveries"))]
            exp[(*M.key_of(d), i + 1, inn.get("team"), sum(M.runs(b, "total") or 0 for b in bs),
                 sum(len(M.wickets(b) or []) for b in bs), sum(0 if M.is_wide_or_noball(b) else 1 for b in bs),
                 sum(1 for o in M.lst(inn.get("overs")) if M.lst(M.obj(o).get("deliveries"))),
                 M._int(M.obj(inn.get("target")).get("runs")))] += 1
    assert rows(jobs.innings_summary(spark, tables_dir)) == exp


def test_side_scores(spark, tables_dir, win):
    exp = Counter()
    for _, _, d, _ in win:
        for t in M.teams(d["info"]):
            if t is None:
                continue
            m = M.side(d, t)
            exp[(*M.key_of(d), t, m["total_score"], m["wicket_lost"], M.obj(d["info"].get("outcome")).get("winner"))] += 1
    assert rows(jobs.side_scores(spark, tables_dir)) == exp


def test_team_and_format_dims(spark, tables_dir, win):
    names = sorted({t for _, _, d, _ in win for t in M.teams(d["info"]) if t is not None})
    assert rows(jobs.team_dim(spark, tables_dir)) == Counter((i + 1, n) for i, n in enumerate(names))
    fmts = {d["info"].get("match_type") for _, _, d, _ in win} - {None}
    got = jobs.match_type_dim(spark, tables_dir).collect()
    assert {r["match_type"] for r in got} == fmts and len({r["match_type_id"] for r in got}) == len(fmts)


def test_player_and_venue_dims(spark, tables_dir, win):
    team_ids = {r["team_name"]: r["team_id"] for r in jobs.team_dim(spark, tables_dir).collect()}
    pairs = {(team_ids[t], p) for _, _, d, _ in win for t, ps in M.obj(d["info"].get("players")).items()
             if t in team_ids for p in M.lst(ps) if p is not None}
    got = jobs.player_dim(spark, tables_dir).collect()
    assert {(r["team_id"], r["player_name"]) for r in got} == pairs
    assert len({r["player_id"] for r in got}) == len(got) and min(r["player_id"] for r in got) > 0
    venues = {(d["info"].get("venue"), d["info"].get("city") or "NA") for _, _, d, _ in win}
    got = jobs.venue_dim(spark, tables_dir).collect()
    assert {(r["venue_name"], r["city"]) for r in got} == venues
    assert len({r["venue_id"] for r in got}) == len(got)


def test_date_dim(spark, tables_dir, win):
    ds = [M.dates(d["info"]) for _, _, d, _ in win if M.dates(d["info"])]
    lo, hi = min(ds), max(ds)
    got = jobs.date_dim(spark, tables_dir).collect()
    assert len(got) == (hi - lo).days + 1
    for r in got:
        d = r["full_dt"]
        assert r["date_id"] == (d - lo).days + 1
        assert r["dayofweek"] == d.isoweekday() and r["dayofweekname"] == d.strftime("%a")
        assert r["isweekend"] == (d.isoweekday() >= 6) and r["dayofyear"] == d.timetuple().tm_yday
        assert r["quarter"] == (d.month - 1) // 3 + 1 and r["day"] == r["dayofmonth"] == d.day


def test_referee_dim(spark, tables_dir, win):
    exp = set()
    for _, _, d, _ in win:
        o = M.obj(d["info"].get("officials"))
        for lst, i, role in [("match_referees", 0, "match_referee"), ("reserve_umpires", 0, "reserve_umpire"),
                             ("tv_umpires", 0, "tv_umpire"), ("umpires", 0, "umpire"), ("umpires", 1, "umpire")]:
            n = M.get(o.get(lst), i)
            if n is not None:
                exp.add((n, role))
    got = jobs.referee_dim(spark, tables_dir).collect()
    assert {(r["referee_name"], r["referee_type"]) for r in got if r["referee_id"] != 0} == exp
    assert (0, "Unknown", "unknown") in {tuple(r) for r in got}
    assert len({r["referee_id"] for r in got}) == len(got)


def _labels(spark, tables_dir):
    t = {r["team_id"]: r["team_name"] for r in jobs.team_dim(spark, tables_dir).collect()}
    return t


def test_match_fact(spark, tables_dir, win):
    from crease.plans import facts as FT
    docs, dims = jobs._winners_and_dims(spark, tables_dir)
    got = FT.match_fact(FT.with_match_ids(docs), dims, keep_key=True).collect()
    teams = _labels(spark, tables_dir)
    by_key = {M.key_of(d): d for _, _, d, _ in win}
    assert len(got) == len(win) and len({r["match_id"] for r in got}) == len(got)
    for r in got:
        d = by_key[(r["match_type"], r["gender"], r["match_type_number"])]
        a, b = M.teams(d["info"])
        for t, s in [(a, "a"), (b, "b")]:
            m = M.side(d, t)
            for k in ["overs_played", "bowls_played", "extra_bowls_played", "extra_runs_scored", "fours", "sixes",
                      "total_score", "wicket_lost"]:
                assert r[f"{k}_by_team_{s}"] == m[k], (k, s)
        assert teams.get(r["team_a_id"]) == a and teams.get(r["team_b_id"]) == b
        o = M.obj(d["info"].get("outcome"))
        assert teams.get(r["winner_team_id"]) == o.get("winner")
        assert r["match_result"] == M.match_result(d["info"])
        assert r["toss_decision"] == M.first_upper(M.obj(d["info"].get("toss")).get("decision"))
        assert r["total_overs"] == M._int(d["info"].get("overs"))
        if M.get(M.obj(d["info"].get("officials")).get("match_referees"), 0) is None:
            assert r["referee_id"] == 0


def test_delivery_fact(spark, tables_dir, win):
    got = jobs.delivery_fact(spark, tables_dir)
    exp = Counter()
    for _, _, d, _ in win:
        for inn, over, ball, team, b in M.balls(d):
            def lab(xs):
                xs = sorted(x for x in xs if x is not None)
                return ",".join(xs) if xs else "None"
            ws = M.wickets(b) or []
            exp[(inn, over, ball, M.runs(b, "batter"), M.runs(b, "extras") or 0, lab((M.extras(b) or {}).keys()),
                 lab(w.get("player_out") for w in ws), lab(w.get("kind") for w in ws))] += 1
    assert rows(got, ["innings_no", "over", "ball_no", "runs", "extra_runs", "extra_type", "player_out",
                      "player_out_kind"]) == exp
    assert got.where("batter_id is null or bowler_id is null or team_id is null").count() == 0


def test_reports(spark, tables_dir, win):
    # team_results
    exp = Counter()
    for _, _, d, _ in win:
        o = M.obj(d["info"].get("outcome"))
        for t in M.teams(d["info"]):
            if t is None:
                continue
            exp[(t, d["info"].get("match_type"))] += 0
    tr = defaultdict(lambda: [0] * 6)
    for _, _, d, _ in win:
        o = M.obj(d["info"].get("outcome"))
        for t in M.teams(d["info"]):
            if t is None:
                continue
            x = tr[(t, d["info"].get("match_type"))]
            x[0] += 1
            x[1] += o.get("winner") == t
            x[2] += o.get("winner") is not None and o.get("winner") != t
            x[3] += o.get("result") == "tie"
            x[4] += o.get("result") == "no result"
            x[5] += o.get("result") == "draw"
    assert rows(jobs.team_results(spark, tables_dir)) == Counter((*k, *v) for k, v in tr.items())
    # dismissal kinds and extras
    dk, ek = Counter(), defaultdict(lambda: [0, 0])
    for _, _, d, _ in win:
        for _, _, _, team, b in M.balls(d):
            for w in M.wickets(b) or []:
                dk[(d["info"].get("match_type"), w.get("kind"))] += 1
            for k, v in (M.extras(b) or {}).items():
                e = ek[(M.other(d["info"], team), k)]
                e[0] += 1
                e[1] += M._int(v) or 0
    assert rows(jobs.dismissal_kinds(spark, tables_dir)) == Counter((*k, v) for k, v in dk.items())
    assert rows(jobs.extras_by_kind(spark, tables_dir)) == Counter((*k, *v) for k, v in ek.items())


def test_batting_and_bowling(spark, tables_dir, win):
    bat = defaultdict(lambda: [set(), 0, 0, 0, 0, 0])
    bowl = defaultdict(lambda: [0, 0, 0])
    for f, n, d, _ in win:
        mt = d["info"].get("match_type")
        for inn, _, _, _, b in M.balls(d):
            for who in (b.get("batter"), b.get("non_striker")):
                if who is not None:
                    bat[(who, mt)][0].add((f["file_path"], n, inn))
            x = bat[(b.get("batter"), mt)]
            x[1] += M.runs(b, "batter") or 0
            x[2] += 0 if "wides" in (M.extras(b) or {}) else 1
            x[3] += M.runs(b, "batter") == 4
            x[4] += M.runs(b, "batter") == 6
            for w in M.wickets(b) or []:
                if w.get("player_out") is not None:
                    bat[(w.get("player_out"), mt)][5] += 1
            y = bowl[(b.get("bowler"), mt)]
            e = M.extras(b) or {}
            y[0] += 0 if M.is_wide_or_noball(b) else 1
            y[1] += (M.runs(b, "total") or 0) - sum(M._int(e.get(k)) or 0 for k in ("byes", "legbyes", "penalty"))
            y[2] += sum(1 for w in M.wickets(b) or []
                        if w.get("kind") not in ("run out", "retired hurt", "retired out", "obstructing the field"))
    batters = {b.get("batter") for _, _, d, _ in win for *_, b in M.balls(d)}
    exp = Counter()
    for (name, mt), x in bat.items():
        if name in batters and any(bb.get("batter") == name and d["info"].get("match_type") == mt
                                   for _, _, d, _ in win for *_, bb in M.balls(d)):
            exp[(name, mt, len(x[0]), x[1], x[2], x[3], x[4], x[5])] += 1
    assert rows(jobs.batter_stats(spark, tables_dir)) == exp
    assert rows(jobs.bowler_stats(spark, tables_dir)) == Counter((*k, *v) for k, v in bowl.items() if k[0] is not None)
    totals = defaultdict(int)
    for _, _, d, _ in win:
        for *_, b in M.balls(d):
            totals[(d["info"].get("match_type"), b.get("batter"))] += M.runs(b, "batter") or 0
    exp = Counter()
    for mt in {k[0] for k in totals}:
        ranked = sorted(((-v, name) for (m, name), v in totals.items() if m == mt))[:10]
        for i, (v, name) in enumerate(ranked):
            exp[(mt, i + 1, name, -v)] += 1
    assert rows(jobs.top_run_scorers(spark, tables_dir)) == exp


def test_match_level_reports(spark, tables_dir, win):
    h2h = defaultdict(lambda: [0, 0, 0, 0])
    ss = defaultdict(lambda: [0, 0, 0, 0])
    pom = Counter()
    offs = Counter()
    toss = defaultdict(lambda: [0, 0])
    for _, _, d, _ in win:
        info = d["info"]
        a, b = M.teams(info)
        o = M.obj(info.get("outcome"))
        if a is not None and b is not None:
            t1, t2 = min(a, b), max(a, b)
            x = h2h[(t1, t2, info.get("match_type"))]
            x[0] += 1
            x[1] += o.get("winner") == t1
            x[2] += o.get("winner") == t2
            x[3] += o.get("winner") is None
        bs = list(M.balls(d))
        y = ss[(None if info.get("season") is None else str(info.get("season")), info.get("match_type"), info.get("gender"))]
        y[0] += 1
        y[1] += len(bs)
        y[2] += sum(M.runs(b, "total") or 0 for *_, b in bs)
        y[3] += sum(len(M.wickets(b) or []) for *_, b in bs)
        for p in M.lst(info.get("player_of_match")):
            pom[(p, info.get("match_type"))] += 1
        ob = M.obj(info.get("officials"))
        seen = set()
        for lst, role in [("match_referees", "match_referee"), ("reserve_umpires", "reserve_umpire"),
                          ("tv_umpires", "tv_umpire"), ("umpires", "umpire")]:
            for nme in M.lst(ob.get(lst)):
                if nme is not None:
                    seen.add((nme, role))
        for s in seen:
            offs[s] += 1
        tw = M.obj(info.get("toss")).get("winner")
        if tw is not None and o.get("winner") is not None:
            z = toss[(info.get("match_type"), (M.obj(info.get("toss")).get("decision") or "").lower() or None)]
            z[0] += 1
            z[1] += tw == o.get("winner")
    assert rows(jobs.head_to_head(spark, tables_dir)) == Counter((*k, *v) for k, v in h2h.items())
    assert rows(jobs.season_summary(spark, tables_dir)) == Counter((*k, *v) for k, v in ss.items())
    assert rows(jobs.player_of_match_awards(spark, tables_dir)) == Counter((*k, v) for k, v in pom.items())
    assert rows(jobs.official_appearances(spark, tables_dir)) == Counter((*k, v) for k, v in offs.items())
    assert rows(jobs.toss_impact(spark, tables_dir)) == Counter((*k, v[0], v[1], round(v[1] / v[0], 6))
                                                                for k, v in toss.items())


def test_over_progression_and_rates(spark, tables_dir, win):
    exp = Counter()
    rates = defaultdict(list)
    for _, _, d, _ in win:
        for i, inn in enumerate(M.lst(d.get("innings"))):
            cr = cw = 0
            for o in M.lst(M.obj(inn).get("overs")):
                bs = M.lst(M.obj(o).get("deliveries"))
                r = sum(M.runs(M.obj(b), "total") or 0 for b in bs)
                cr += r
                cw += sum(len(M.wickets(M.obj(b)) or []) for b in bs)
                if bs:
                    exp[(*M.key_of(d), i + 1, M._int(o.get("over")) + 1, r, cr, cw)] += 1
                    rates[(d["info"].get("match_type"), i + 1, M._int(o.get("over")) + 1)].append(r)
    assert rows(jobs.innings_over_progression(spark, tables_dir)) == exp
    assert rows(jobs.over_run_rates(spark, tables_dir)) == Counter(
        (*k, len(v), round(sum(v) / len(v), 6)) for k, v in rates.items())


def test_late_file_report(spark, tables_dir):
    files = M.read_files(tables_dir, ("match_files", "arriving_files"))
    exp = Counter()
    for f, n, d, _ in M.accepted(files):
        ed = M.dates(d["info"])
        if ed is None:
            continue
        lag = (f["modified_ts"].date() - ed).days
        if lag > 30:
            exp[(*M.key_of(d), f["file_path"], n, ed, lag)] += 1
    assert rows(jobs.late_file_report(spark, tables_dir)) == exp


def test_json_null_tokens(spark, tables_dir, files):
    exp = Counter()

    def walk(v, path, out):
        if isinstance(v, dict):
            for k, x in v.items():
                walk(x, f"{path}.{k}", out)
        elif isinstance(v, list):
            for i, x in enumerate(v):
                walk(x, f"{path}[{i}]", out)
        elif isinstance(v, str) and v in M.TOKENS:
            out.append((path, v))

    for f in files:
        try:
            v = M.strict_load(f["content"])
        except M.Invalid:
            continue
        for i, e in enumerate(v if isinstance(v, list) else [v]):
            found = []
            walk(e, "$", found)
            for p, t in found:
                exp[(f["file_path"], i + 1, p, t)] += 1
    assert rows(jobs.json_null_tokens(spark, tables_dir)) == exp


def test_file_manifest_matches_sql(spark, tables_dir):
    import duckdb

    from crease.sources.landing import FILE_MANIFEST_SQL
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW match_files AS SELECT * FROM '{tables_dir}/match_files.parquet'")
    exp = Counter((p, s, t.replace(tzinfo=None)) for p, s, t in con.execute(FILE_MANIFEST_SQL).fetchall())
    assert rows(jobs.file_manifest(spark, tables_dir)) == exp


def test_venue_dim_enriched(spark, tables_dir, win):
    import pyarrow.parquet as pq
    grounds = pq.read_table(f"{tables_dir}/grounds.parquet").to_pylist()
    attrs = ["state", "country", "continent", "end_names", "capacity", "pitch", "flood_light", "established_dt",
             "playing_area", "other_sports", "curator", "latitude", "longitude"]
    distinct = {tuple(sorted((k, v) for k, v in g.items())) for g in grounds}
    distinct = [dict(g) for g in distinct]
    got = {(r["venue_name"], r["city"]): r for r in jobs.venue_dim_enriched(spark, tables_dir).collect()}
    venues = {(d["info"].get("venue"), d["info"].get("city") or "NA") for _, _, d, _ in win}
    assert set(got) == venues
    for (v, c), r in got.items():
        match = [g for g in distinct if (g["venue_name"] or "").strip().lower() == v.strip().lower()
                 and (g["city"] is None or g["city"] == c)]
        exp = [match[0][a] for a in attrs] if len(match) == 1 else [None] * len(attrs)
        out = [r[a if a != "latitude" else "lattitude"] for a in attrs]
        assert [_norm(x) for x in out] == [_norm(x) for x in exp], (v, c)


def test_partnerships(spark, tables_dir, win):
    exp = Counter()
    for _, _, d, _ in win:
        for i, inn in enumerate(M.lst(d.get("innings"))):
            bs = [(M._int(M.obj(o).get("over")), j, M.obj(b)) for o in M.lst(M.obj(inn).get("overs"))
                  for j, b in enumerate(M.lst(M.obj(o).get("deliveries")))]
            bs.sort(key=lambda x: (x[0], x[1]))
            parts, prev = [], None
            for _, _, b in bs:
                pair = (b.get("batter"), b.get("non_striker"))
                pair = tuple(sorted(pair, key=lambda x: (x is None, x or "")))
                if pair != prev:
                    parts.append([pair, 0, 0, 0, 0])
                    prev = pair
                p = parts[-1]
                p[1] += M.runs(b, "total") or 0
                p[2] += 0 if M.is_wide_or_noball(b) else 1
                p[3] += (M.runs(b, "batter") or 0) if b.get("batter") == pair[0] else 0
                p[4] += (M.runs(b, "batter") or 0) if b.get("batter") == pair[1] else 0
            for k, (pair, r, n, r1, r2) in enumerate(parts):
                exp[(*M.key_of(d), i + 1, k + 1, inn.get("team"), pair[0], pair[1], r, n, r1, r2)] += 1
    assert rows(jobs.partnerships(spark, tables_dir)) == exp


def test_legacy_delivery_layout(spark, tables_dir, files):
    acc = M.accepted(files)
    flat = Counter()
    for _, _, d, _ in acc:
        for _, over, _, team, b in M.balls(d):
            ex = list((M.extras(b) or {}).items()) or [(None, None)]
            ws = M.wickets(b) or [None]
            for k, v in ex:
                for w in ws:
                    flat[(M._int(d["info"].get("match_type_number")), team, over, b.get("bowler"), b.get("batter"),
                          b.get("non_striker"), M.runs(b, "batter"), M.runs(b, "extras"), M.runs(b, "total"), k,
                          M._int(v), (w or {}).get("player_out"), (w or {}).get("kind"))] += 1
    got = jobs.delivery_flat_reference(spark, tables_dir)
    assert rows(got, got.columns[:13]) == flat
    # Name-only player lookups: a ball row repeats once per (bowler, batter, non-striker) id combination.
    ids = Counter()
    for _, _, d, _ in acc:
        for team, names in M.obj(d["info"].get("players")).items():
            for n in M.lst(names):
                ids[(team, n)] = 1
    per_name = Counter(n for (_, n) in ids)
    teams = {t for _, _, d, _ in acc for t in M.teams(d["info"]) if t is not None}
    expected_rows = sum(c * per_name[k[3]] * per_name[k[4]] * per_name[k[5]] for k, c in flat.items() if k[1] in teams)
    legacy = jobs.delivery_fact_reference(spark, tables_dir)
    assert legacy.agg({"copies": "sum"}).first()[0] == expected_rows
    assert legacy.count() == sum(c for k, c in flat.items()
                                 if k[1] in teams and per_name[k[3]] and per_name[k[4]] and per_name[k[5]])


def test_legacy_match_fact(spark, tables_dir, files):
    acc = M.accepted(files)
    teams = {t for _, _, d, _ in acc for t in M.teams(d["info"]) if t is not None}
    flat = defaultdict(list)
    for _, _, d, _ in acc:
        for _, over, _, team, b in M.balls(d):
            ex = list((M.extras(b) or {}).items()) or [(None, None)]
            for _, v in ex:
                for w in (M.wickets(b) or [None]):
                    flat[M._int(d["info"].get("match_type_number"))].append(
                        (team, over, M.runs(b, "batter"), M.runs(b, "extras"), M._int(v), (w or {}).get("player_out")))
    groups = defaultdict(list)
    for w in acc:
        h = M.header(w)
        if (h["event_date"] is None or h["first_team"] not in teams or h["second_team"] not in teams
                or h["match_type"] is None or h["venue"] is None or h["city"] is None
                or h["toss_winner"] not in teams or h["winner"] not in teams or not flat[h["match_type_number"]]):
            continue
        g = (h["match_type_number"], h["event_date"], h["first_team"], h["second_team"], h["match_type"], h["venue"],
             h["city"], h["toss_winner"], h["toss_decision"], h["match_result"], h["winner"])
        groups[g] += [(r, h["first_team"], h["second_team"]) for r in flat[h["match_type_number"]]]

    def side(rs, pick):
        def s(vals):
            vals = list(vals)
            return None if vals and all(v is None for v in vals) else sum(v or 0 for v in vals)
        mine = [r if pick(r, a, b) else None for r, a, b in rs]
        overs = max((r[1] if r is not None else 0) for r in mine)
        balls = sum(1 for r in mine if r is not None)
        extra_balls = s((r[3] if r is not None else 0) for r in mine)
        extra_runs = s((r[4] if r is not None else 0) for r in mine)
        bat = s((r[2] if r is not None else 0) for r in mine)
        total = None if bat is None or extra_runs is None else bat + extra_runs
        wk = sum(1 for r in mine if r is not None and r[5] is not None)
        return (overs, balls, extra_balls, extra_runs, 0, 0, total, wk)

    exp = Counter()
    for g, rs in groups.items():
        exp[(g[0], *side(rs, lambda r, a, b: r[0] == a), *side(rs, lambda r, a, b: r[0] == b))] += 1
    cols = ["match_id"] + [f"{m}_by_team_{x}" for x in "ab" for m in
                           ["overs_played", "bowls_played", "extra_bowls_played", "extra_runs_scored", "fours", "sixes",
                            "total_score", "wicket_lost"]]
    assert rows(jobs.match_fact_reference(spark, tables_dir), cols) == exp


def test_added_reports(spark, tables_dir, win):
    both = M.read_files(tables_dir, ("match_files", "arriving_files"))
    by_hash = defaultdict(list)
    for f in both:
        by_hash[M.md5(f["content"])].append(f)
    exp = Counter()
    for h, fs in by_hash.items():
        if len(fs) > 1:
            first = min(f["modified_ts"] for f in fs).replace(tzinfo=None)
            for f in fs:
                exp[(f["file_path"], h, f["file_size"], f["modified_ts"].replace(tzinfo=None), len(fs), first)] += 1
    assert rows(jobs.duplicate_content(spark, tables_dir)) == exp

    ds = [M.dates(d["info"]) for _, _, d, _ in win if M.dates(d["info"])]
    assert rows(jobs.match_date_range(spark, tables_dir)) == Counter([(min(ds), max(ds), (max(ds) - min(ds)).days + 1)])

    arrivals = M.winners(M.read_files(tables_dir, ("arriving_files",)))
    old_teams = {t for _, _, d, _ in win for t in M.teams(d["info"]) if t is not None}
    new_teams = {t for _, _, d, _ in arrivals for t in M.teams(d["info"]) if t is not None} - old_teams
    assert rows(jobs.new_teams_in_arrivals(spark, tables_dir)) == Counter((t,) for t in new_teams)
    old_keys = {M.key_of(d) for _, _, d, _ in win}
    fresh = Counter((*M.key_of(d), f["file_path"]) for f, _, d, _ in arrivals if M.key_of(d) not in old_keys)
    assert rows(jobs.new_matches_in_arrivals(spark, tables_dir),
                ["match_type", "gender", "match_type_number", "stg_file_name"]) == fresh

    import pyarrow.parquet as pq
    grounds = pq.read_table(f"{tables_dir}/grounds.parquet").to_pylist()
    counts = Counter((d["info"].get("venue"), d["info"].get("city") or "NA") for _, _, d, _ in win
                     if d["info"].get("venue") is not None)
    exp = Counter()
    for (v, c), n in counts.items():
        if not any((g["venue_name"] or "").strip().lower() == v.strip().lower() and (g["city"] is None or g["city"] == c)
                   for g in grounds):
            exp[(v, c, n)] += 1
    assert rows(jobs.unmatched_venues(spark, tables_dir)) == exp


def _json(value):
    return json.dumps(value, sort_keys=True, ensure_ascii=False)


def test_stripped_records_and_roots(spark, tables_dir, files):
    records, roots = Counter(), Counter()
    for f, n, v, valid in M.records(files):
        records[(f["file_path"], n, _json(v))] += 1
        if valid:
            v = M.obj(v)
            parts = [v.get(k) if isinstance(v.get(k), t) else None
                     for k, t in [("meta", dict), ("info", dict), ("innings", list)]]
            roots[(f["file_path"], n, *map(_json, parts))] += 1

    def read(df):
        found = df.select("file_path", "record_no", *[F.to_json(c) for c in df.columns[2:]]).collect()
        return Counter((*r[:2], *[_json(json.loads(v or "null")) for v in r[2:]]) for r in found)

    assert read(jobs.json_strip_outer_array(spark, tables_dir)) == records
    assert read(jobs.root_split(spark, tables_dir)) == roots


def test_one_match_and_preview(spark, tables_dir, win):
    key, doc = min((M.key_of(d), i) for i, (_, _, d, _) in enumerate(win) if None not in M.key_of(d))
    exp = [(inn, over, ball, team, b.get("batter"), b.get("bowler"), b.get("non_striker"), M.runs(b, "batter"),
            M.runs(b, "total")) for inn, over, ball, team, b in M.balls(win[doc][2])]
    assert [tuple(r) for r in jobs.single_match_deliveries(spark, tables_dir).collect()] == exp
    assert [tuple(r) for r in jobs.single_match_deliveries(spark, tables_dir, *key).collect()] == exp
    headers = Counter((*M.key_of(d), d["info"].get("venue"), *M.teams(d["info"])) for _, _, d, _ in win)
    preview = rows(jobs.table_preview(spark, tables_dir))
    assert preview.total() == min(10, len(win)) and preview <= headers


def test_match_keys_and_spine(spark, tables_dir, win):
    def ids(job, *labels):
        return {tuple(r[c] for c in labels): r[0] for r in job(spark, tables_dir).collect()}

    teams, venues = ids(jobs.team_dim, "team_name"), ids(jobs.venue_dim, "venue_name", "city")
    formats, days = ids(jobs.match_type_dim, "match_type"), ids(jobs.date_dim, "full_dt")
    officials = ids(jobs.referee_dim, "referee_name", "referee_type")
    exp = Counter()
    for _, _, d, _ in win:
        info = d["info"]
        a, b = M.teams(info)
        referee = M.get(M.obj(info.get("officials")).get("match_referees"), 0)
        exp[(*M.key_of(d), days.get((M.dates(info),)), teams.get((a,)), teams.get((b,)),
             formats.get((info.get("match_type"),)), venues.get((info.get("venue"), info.get("city") or "NA")),
             officials.get((referee, "match_referee"), 0))] += 1
    assert rows(jobs.match_keys(spark, tables_dir)) == exp
    assert rows(jobs.date_spine(spark, tables_dir)) == Counter(days.keys())


def test_match_scorecard(spark, tables_dir, win):
    exp = Counter()
    for _, _, d, _ in win:
        info, (a, b) = d["info"], M.teams(d["info"])
        toss, (x, y) = M.obj(info.get("toss")), (M.side(d, a), M.side(d, b))
        exp[(*M.key_of(d), a, b, info.get("venue"), toss.get("winner"), M.first_upper(toss.get("decision")),
             M.obj(info.get("outcome")).get("winner"), M.dates(info),
             x["total_score"], x["wicket_lost"], y["total_score"], y["wicket_lost"])] += 1
    assert rows(jobs.match_scorecard(spark, tables_dir), [
        "match_type", "gender", "match_type_number", "team_a", "team_b", "venue", "toss_winner", "toss_decision",
        "winner", "event_date", "runs_a", "wickets_a", "runs_b", "wickets_b"]) == exp


def test_venue_scoring(spark, tables_dir, win):
    firsts = defaultdict(list)
    for _, _, d, _ in win:
        if d["innings"]:
            firsts[(d["info"].get("venue"), d["info"].get("match_type"))].append(
                sum(M.runs(b, "total") or 0 for inn, *_, b in M.balls(d) if inn == 1))
    assert rows(jobs.venue_scoring(spark, tables_dir)) == Counter(
        (*k, len(v), round(sum(v) / len(v), 6)) for k, v in firsts.items())
