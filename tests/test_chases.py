"""Chances of chasing sides: the state before each ball, and how good the chances are."""

from __future__ import annotations

import math
from collections import Counter

import docs as D
import model as M

from crease import jobs
from crease.plans.chases import chase_balls, with_win_probability
from crease.plans.documents import typed_documents
from crease.sources import records as RC


def _states(files):
    """(key, over, ball, runs needed, balls left, wickets lost, won) before every ball of every chase."""
    for _, _, doc, _ in M.winners(files):
        winner, inns = M.obj(doc["info"].get("outcome")).get("winner"), doc["innings"]
        target = M.obj(M.obj(M.get(inns, 1)).get("target"))
        if len(inns) != 2 or None in (winner, target.get("runs"), target.get("overs")):
            continue
        need, left, lost = target["runs"], int(target["overs"] * doc["info"]["balls_per_over"]), 0
        for inn, over, ball, team, b in M.balls(doc):
            if inn == 2:
                yield (*M.key_of(doc), over, ball, need, left, lost, team == winner)
                need -= M.runs(b, "total") or 0
                left -= not M.is_wide_or_noball(b)
                lost += len(M.wickets(b) or [])


def test_states_before_each_ball(spark, tables_dir):
    got = jobs.chase_win_probability(spark, tables_dir).collect()
    assert Counter(tuple(r)[:-1] for r in got) == Counter(_states(M.read_files(tables_dir, ["arriving_files"])))
    assert all(0 <= r.win_probability <= 1 for r in got)


def test_chances_beat_the_share_of_won_chases(spark, large_tables_dir):
    known = [s[-1] for s in _states(M.read_files(large_tables_dir))]
    share = sum(known) / len(known)
    got = jobs.chase_win_probability(spark, large_tables_dir).collect()

    def loss(chance):
        return -sum(math.log(max(chance(r) if r.chase_won else 1 - chance(r), 1e-15)) for r in got) / len(got)

    assert loss(lambda r: r.win_probability) < 0.8 * loss(lambda r: share)


def _chases(spark, winners):
    """Invented matches in which the second side needs 8 and hits a six and a single."""
    second = D.innings("Beta Side", [[D.ball(bat=6), D.ball(bat=1, extras={"wides": 1})]])
    second["target"] = {"runs": 8, "overs": 1}
    first = D.innings("Alpha XI", [[D.ball(bat=4), D.ball(bat=3)]])
    files = [(f"{i}.json", D.text(D.match(i, winner=w, innings_list=[first, second])), D.at(1))
             for i, w in enumerate(winners)]
    return chase_balls(typed_documents(RC.raw_rows(D.landed(spark, files))))


def test_nothing_or_one_outcome_to_learn_from(spark):
    balls = _chases(spark, ["Beta Side", None])
    assert [tuple(r)[3:] for r in balls.orderBy("ball_no").collect()] == [(1, 1, 8, 6, 0, True), (1, 2, 2, 5, 0, True)]
    for known, chance in [(balls.limit(0), 0.5), (balls, 0.75), (_chases(spark, ["Alpha XI"]), 0.25)]:
        assert {r.win_probability for r in with_win_probability(balls, known).collect()} == {chance}
