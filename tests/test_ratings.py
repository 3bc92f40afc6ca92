"""Player ratings against the same equations solved at once, in memory."""

from collections import defaultdict

import model as M
import numpy as np
import pytest

from crease import jobs
from crease.plans.ratings import PENALTY, player_ratings


def _expected(files):
    faced = defaultdict(list)
    for _, _, doc, _ in M.winners(files):
        for _, _, _, _, d in M.balls(doc):
            if "wides" not in (M.extras(d) or {}) and None not in (d.get("batter"), d.get("bowler")):
                faced[M.key_of(doc)[:2]].append((("batter", d["batter"]), ("bowler", d["bowler"]), M.runs(d, "batter") or 0))
    out = {}
    for group, seen in faced.items():
        players = sorted({p for s in seen for p in s[:2]})
        place = {p: i + 1 for i, p in enumerate(players)}
        left, right = np.diag([0.0] + [PENALTY] * len(players)), np.zeros(len(players) + 1)
        count = defaultdict(int)
        for batter, bowler, runs in seen:
            at = [0, place[batter], place[bowler]]
            left[np.ix_(at, at)] += 1
            right[at] += runs
            count[batter] += 1
            count[bowler] += 1
        solution = np.linalg.solve(left, right)
        out |= {(*group, *p): (count[p], solution[0] + solution[place[p]]) for p in players}
    return out


def test_ratings_solve_the_equations(spark, tables_dir):
    expected = _expected(M.read_files(tables_dir))
    got = jobs.player_ratings(spark, tables_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        balls, rating = expected[tuple(r)[:4]]
        assert r.balls == balls and r.rating == pytest.approx(rating, rel=1e-6, abs=1e-6)


def test_no_matches_give_no_ratings(spark, tables_dir):
    assert player_ratings(jobs.backlog_documents(spark, tables_dir).limit(0)).count() == 0
