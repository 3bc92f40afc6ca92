"""Each integrity check finds exactly the violations planted in small invented tables."""

from __future__ import annotations

import pytest

from crease.operators import checks as CK

NOT_NULL = {"match": ["team_id", "label"]}
KEYS = {"team": ["team_id"], "match": ["match_id"]}
RELATIONS = [("match", "team_id", "team", "team_id"), ("match", "other_id", "team", "team_id")]
WIDTHS = {"match": {"score": 3, "label": 4}}


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "team": spark.createDataFrame([(1,), (2,), (2,)], "team_id long"),
        "match": spark.createDataFrame(
            [(1, 1, 2, 999, "four"), (2, 7, None, -1000, "fiver"), (3, 7, 1, 5, None), (None, None, 8, 12345, "x")],
            "match_id long, team_id long, other_id long, score long, label string"),
    }


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_checks_find_what_is_planted(tables):
    assert _rows(CK.check_not_null(tables, NOT_NULL)) == [("match", "label", 1), ("match", "team_id", 1)]
    assert _rows(CK.check_primary_key(tables, KEYS)) == [("match", "", 1), ("team", "2", 2)]
    assert _rows(CK.check_foreign_key(tables, RELATIONS)) == [("match.other_id", 8, 1), ("match.team_id", 7, 2)]
    assert _rows(CK.check_width(tables, WIDTHS, {"label"})) == [
        ("match", "label", "fiver", 1), ("match", "score", "-1000", 1), ("match", "score", "12345", 1)]


def test_report_counts_them_and_lists_zeros(tables):
    got = _rows(CK.integrity_report(tables, NOT_NULL, KEYS, [*RELATIONS, ("team", "team_id", "team", "team_id")],
                                    WIDTHS, {"label"}))
    assert got == [
        ("foreign_key", "match", "other_id", 1), ("foreign_key", "match", "team_id", 2),
        ("foreign_key", "team", "team_id", 0), ("not_null", "match", "label", 1), ("not_null", "match", "team_id", 1),
        ("primary_key", "match", "match_id", 1), ("primary_key", "team", "team_id", 2),
        ("width", "match", "label", 1), ("width", "match", "score", 2),
    ]
