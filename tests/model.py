"""A plain-Python model of the warehouse rules, used as the expected answer.

It reads landing tables row by row with the standard ``json`` module and
applies the rules directly, without Spark, so that tests can compare every
job's output with an independent brute-force computation.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq

TOKENS = {"", "null", "\\n"}


class Invalid(Exception):
    pass


def _no_dup(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("repeated key")
    return dict(pairs)


def _no_constant(name):
    raise Invalid(name)


def strict_load(text: str):
    """Parse strict JSON: no repeated keys, no NaN, no BOM, nothing after the value."""
    if text is None:
        raise Invalid("null")
    try:
        return json.loads(text, object_pairs_hook=_no_dup, parse_constant=_no_constant)
    except (ValueError, Invalid) as e:
        raise Invalid(str(e)) from e


def null_tokens(v):
    if isinstance(v, dict):
        return {k: null_tokens(x) for k, x in v.items()}
    if isinstance(v, list):
        return [null_tokens(x) for x in v]
    if isinstance(v, str) and v in TOKENS:
        return None
    return v


def read_files(tables_dir: str, names=("match_files",)) -> list[dict]:
    rows = []
    for n in names:
        rows += pq.read_table(f"{tables_dir}/{n}.parquet").to_pylist()
    return rows


def records(files):
    """(file, record_no, value or None, valid) per record."""
    out = []
    for f in files:
        try:
            v = strict_load(f["content"])
        except Invalid:
            out.append((f, 1, None, False))
            continue
        v = null_tokens(v)
        elems = v if isinstance(v, list) else [v]
        for i, e in enumerate(elems):
            out.append((f, i + 1, e, True))
    return out


def reason(rec):
    f, n, v, valid = rec
    if not valid:
        return "invalid_json"
    if not isinstance(v, dict):
        return "not_object"
    if not isinstance(v.get("meta"), dict) or not isinstance(v.get("info"), dict) or not isinstance(v.get("innings"), list):
        return "missing_root"
    return None


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def accepted(files):
    return [r for r in records(files) if reason(r) is None]


def _int(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, float):
        return int(x)
    if isinstance(x, str):
        try:
            return int(x)
        except ValueError:
            return None
    return None


def key_of(doc):
    info = doc["info"]
    return (info.get("match_type"), info.get("gender"), _int(info.get("match_type_number")))


def winners(files, rule="revision"):
    """Accepted records that count, one per natural key."""
    acc = accepted(files)
    groups = defaultdict(list)
    for r in acc:
        f, n, doc, _ = r
        k = key_of(doc)
        if None in k:
            k = ("own", f["file_path"], n)
        groups[k].append(r)

    def order(r):
        f, n, doc, _ = r
        rev = _int(doc["meta"].get("revision"))
        base = (f["modified_ts"], f["file_path"], n)
        if rule == "arrival":
            return base
        return ((0, -rev) if rev is not None else (1, 0), *base)

    return [min(rs, key=order) for rs in groups.values()]


def dates(info):
    d = info.get("dates")
    if isinstance(d, list) and d and isinstance(d[0], str):
        try:
            return dt.date.fromisoformat(d[0])
        except ValueError:
            return None
    return None


def get(lst, i):
    return lst[i] if isinstance(lst, list) and len(lst) > i else None


def obj(v):
    return v if isinstance(v, dict) else {}


def lst(v):
    return v if isinstance(v, list) else []


def teams(info):
    t = info.get("teams")
    return get(t, 0), get(t, 1)


def other(info, team):
    a, b = teams(info)
    if team == a:
        return b
    if team == b:
        return a
    return None


def balls(doc):
    """(innings_no, over, ball_no, team, delivery) for every ball."""
    for i, inn in enumerate(lst(doc.get("innings"))):
        inn = obj(inn)
        for ov in lst(inn.get("overs")):
            ov = obj(ov)
            for j, d in enumerate(lst(ov.get("deliveries"))):
                yield i + 1, (_int(ov.get("over")) + 1 if _int(ov.get("over")) is not None else None), j + 1, inn.get("team"), obj(d)


def runs(d, part):
    return _int(obj(d.get("runs")).get(part))


def extras(d):
    e = d.get("extras")
    return e if isinstance(e, dict) else None


def wickets(d):
    w = d.get("wickets")
    return w if isinstance(w, list) else None


def is_wide_or_noball(d):
    e = extras(d) or {}
    return "wides" in e or "noballs" in e


def match_result(info):
    o = obj(info.get("outcome"))
    if o.get("winner") is not None:
        return "Result Declared"
    r = o.get("result")
    return {"tie": "Tie", "no result": "No Result"}.get(r, r)


def first_upper(s):
    return None if s is None else s[:1].upper() + s[1:].lower()


def header(w):
    f, n, doc, _ = w
    info = doc["info"]
    ev = obj(info.get("event"))
    mn = ev.get("match_number")
    stage = str(mn) if mn is not None else (ev.get("stage") if ev.get("stage") is not None else "NA")
    d = dates(info)
    return {
        "match_type": info.get("match_type"), "gender": info.get("gender"),
        "match_type_number": _int(info.get("match_type_number")),
        "event_name": ev.get("name"), "match_stage": stage, "event_date": d,
        "event_year": d.year if d else None, "event_month": d.month if d else None, "event_day": d.day if d else None,
        "season": None if info.get("season") is None else str(info.get("season")),
        "team_type": info.get("team_type"), "overs": _int(info.get("overs")),
        "balls_per_over": _int(info.get("balls_per_over")), "city": info.get("city"), "venue": info.get("venue"),
        "first_team": teams(info)[0], "second_team": teams(info)[1], "match_result": match_result(info),
        "winner": obj(info.get("outcome")).get("winner") or "NA",
        "toss_winner": obj(info.get("toss")).get("winner"),
        "toss_decision": first_upper(obj(info.get("toss")).get("decision")),
        "stg_file_name": f["file_path"], "stg_file_row_number": n, "stg_file_hashkey": md5(f["content"]),
    }


def side(doc, team):
    """Eight measures of one side over every innings it batted."""
    m = Counter()
    overs = set()
    for inn_no, over, _, t, d in balls(doc):
        if t != team:
            continue
        overs.add((inn_no, over))
        wn = is_wide_or_noball(d)
        m["bowls_played"] += 0 if wn else 1
        m["extra_bowls_played"] += 1 if wn else 0
        m["extra_runs_scored"] += runs(d, "extras") or 0
        m["fours"] += 1 if runs(d, "batter") == 4 else 0
        m["sixes"] += 1 if runs(d, "batter") == 6 else 0
        m["total_score"] += runs(d, "total") or 0
        m["wicket_lost"] += len(wickets(d) or [])
    m["overs_played"] = len(overs)
    return m
