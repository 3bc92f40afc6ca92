"""What match figures, cards, histories and document checks must hold, worked out row by row in plain Python."""

from collections import Counter, defaultdict

import model as M

NOT_CREDITED = {"run out", "retired hurt", "retired out", "obstructing the field"}


def _charged(d):
    return (M.runs(d, "total") or 0) - sum((M.extras(d) or {}).get(k) or 0 for k in ("byes", "legbyes", "penalty"))


def _credited(d):
    return sum(M.obj(w).get("kind") not in NOT_CREDITED for w in M.wickets(d) or [])


def dashboard(docs):
    sums, tops = Counter(), defaultdict(int)
    for _, _, doc, _ in docs:
        info, fmt = doc["info"], doc["info"].get("match_type")
        for team in {t for t in M.lst(info.get("teams")) if t is not None}:
            sums["team", team, fmt, "matches"] += 1
            sums["team", team, fmt, "won"] += M.obj(info.get("outcome")).get("winner") == team
        scores, totals = Counter(), Counter()
        for number, _, _, _, d in M.balls(doc):
            totals[number] += M.runs(d, "total") or 0
            if d.get("batter") is not None:
                name = d["batter"]
                scores[name, number] += M.runs(d, "batter") or 0
                sums["batter", name, fmt, "runs"] += M.runs(d, "batter") or 0
                sums["batter", name, fmt, "balls_faced"] += "wides" not in (M.extras(d) or {})
            if d.get("bowler") is not None:
                sums["bowler", d["bowler"], fmt, "runs_conceded"] += _charged(d)
                sums["bowler", d["bowler"], fmt, "wickets"] += _credited(d)
        for (name, _), score in scores.items():
            tops["batter", name, fmt, "highest_score"] = max(score, tops["batter", name, fmt, "highest_score"])
        if info.get("venue") is not None:
            sums["venue", info["venue"], fmt, "matches"] += 1
            key = "venue", info["venue"], fmt, "highest_total"
            tops[key] = max([tops[key], *totals.values()])
    return {(*k, v) for k, v in [*sums.items(), *tops.items()]}


def cards(docs):
    out = []
    for _, _, doc, _ in docs:
        info = doc["info"]
        rows = {(t, n): Counter() for t, names in M.obj(info.get("players")).items() for n in M.lst(names) if n is not None}
        void = Counter()
        for _, _, _, team, d in M.balls(doc):
            other, ex = M.other(info, team), M.extras(d) or {}
            bat, bowl = rows.get((team, d.get("batter")), void), rows.get((other, d.get("bowler")), void)
            bat["runs"] += M.runs(d, "batter") or 0
            bat["balls_faced"] += "wides" not in ex
            bowl["legal_balls"] += not M.is_wide_or_noball(d)
            bowl["runs_conceded"] += _charged(d)
            bowl["wickets"] += _credited(d)
            for w in M.wickets(d) or []:
                rows.get((team, w.get("player_out")), void)["dismissals"] += 1
                if w.get("kind") == "caught and bowled":
                    bowl["catches"] += 1
                what = {"caught": "catches", "stumped": "stumpings", "run out": "run_outs"}.get(w.get("kind"))
                for name in {M.obj(f).get("name") for f in M.lst(w.get("fielders"))} if what else ():
                    rows.get((other, name), void)[what] += 1
        out += [(*M.key_of(doc), *who, *[c[x] for x in (
            "runs", "balls_faced", "dismissals", "legal_balls", "runs_conceded", "wickets", "catches", "stumpings", "run_outs")])
            for who, c in rows.items()]
    return Counter(out)


def _landing(record):
    return record[0]["modified_ts"], record[0]["file_path"], record[1]


def history(files):
    matches = defaultdict(list)
    for r in M.accepted(files):
        if None not in (*M.key_of(r[2]), M._int(r[2]["meta"].get("revision"))):
            matches[M.key_of(r[2])].append(r)
    out = []
    for key, records in matches.items():
        periods, last = [], None
        for moment in sorted({r[0]["modified_ts"] for r in records}):
            now = min((r for r in records if r[0]["modified_ts"] <= moment),
                      key=lambda r: (-M._int(r[2]["meta"]["revision"]), *_landing(r)))
            if now is not last:
                periods.append((moment, now))
            last = now
        for i, (start, (f, _, doc, _)) in enumerate(periods):
            runs = [M.side(doc, t)["total_score"] if t is not None else 0 for t in M.teams(doc["info"])]
            out.append((*key, start, periods[i + 1][0] if i + 1 < len(periods) else None, M._int(doc["meta"]["revision"]),
                        f["file_path"], M.obj(doc["info"].get("outcome")).get("winner"), *runs))
    return Counter(out)


def violations(files):
    out, seen = Counter(), set()
    for r in sorted(M.accepted(files), key=_landing):
        f, number, doc, _ = r
        info, found = doc["info"], Counter()
        key = M.key_of(doc)
        found["repeated_match"] = None not in key and key in seen
        seen.add(key)
        squads = {t: M.lst(names) for t, names in M.obj(info.get("players")).items()}
        for _, _, _, team, d in M.balls(doc):
            if None in (team, d.get("batter"), d.get("bowler"), d.get("non_striker")):
                found["missing_value"] += 1
            elif not ({d["batter"], d["non_striker"]} <= set(squads.get(team, []))
                      and any(d["bowler"] in names for t, names in squads.items() if t != team)):
                found["unknown_player"] += 1
        found["too_wide"] = sum(M.side(doc, t)["overs_played"] > 99 for t in {b[3] for b in M.balls(doc)} - {None})
        runs = [M.side(doc, t)["total_score"] if t is not None else 0 for t in M.teams(info)]
        outcome, lead = M.obj(info.get("outcome")), abs(runs[0] - runs[1])
        by = M._int(M.obj(outcome.get("by")).get("runs"))
        found["wrong_result"] = outcome.get("method") is None and (
            by is not None and by != lead or outcome.get("result") == "tie" and lead != 0)
        out.update({(f["file_path"], number, rule, int(n)): 1 for rule, n in found.items() if n})
    return out
