"""Builders for small invented match documents and landing tables used in tests.

All names, grounds and numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

LANDED = "file_path string, file_size long, modified_ts timestamp, content string"


def ball(batter="A1", bowler="B1", non_striker="A2", bat=0, extras=None, wickets=None):
    ex = sum((extras or {}).values())
    d = {"batter": batter, "bowler": bowler, "non_striker": non_striker,
         "runs": {"batter": bat, "extras": ex, "total": bat + ex}}
    if extras:
        d["extras"] = extras
    if wickets:
        d["wickets"] = wickets
    return d


def innings(team, overs):
    return {"team": team, "overs": [{"over": i, "deliveries": bs} for i, bs in enumerate(overs)]}


def match(number, teams=("Alpha XI", "Beta Side"), match_type="T20", gender="male", date="2023-03-04",
          venue="Green Park", city="Northtown", winner=None, result=None, revision=1, innings_list=None,
          event=None, officials=None, players=None, toss=("Alpha XI", "bat"), **info_extra):
    info = {
        "balls_per_over": 6, "dates": [date], "event": event if event is not None else {"name": "Cup", "match_number": 1},
        "gender": gender, "match_type": match_type, "match_type_number": number, "overs": 20,
        "players": players if players is not None else {teams[0]: ["A1", "A2", "A3"], teams[1]: ["B1", "B2", "B3"]},
        "season": date[:4], "team_type": "international", "teams": list(teams),
        "toss": {"winner": toss[0], "decision": toss[1]}, "venue": venue,
    }
    if city is not ...:
        info["city"] = city
    if officials is not ...:
        info["officials"] = officials if officials is not None else {
            "match_referees": ["Ref One"], "umpires": ["Ump One", "Ump Two"], "tv_umpires": ["Tv One"],
            "reserve_umpires": ["Res One"]}
    outcome = {}
    if winner:
        outcome = {"winner": winner, "by": {"runs": 5}}
    elif result:
        outcome = {"result": result}
    info["outcome"] = outcome
    info.update(info_extra)
    if innings_list is None:
        innings_list = [innings(teams[0], [[ball(bat=1), ball(bat=4)]]),
                        innings(teams[1], [[ball("B1", "A1", "B2", bat=6)]])]
    return {"meta": {"data_version": "1.0", "created": "2023-01-01", "revision": revision},
            "info": info, "innings": innings_list}


def landed(spark: SparkSession, files: list[tuple[str, str, dt.datetime]]) -> DataFrame:
    """A landing table from (path, text, landing time)."""
    rows = [(p, len(t.encode("utf-8")), ts, t) for p, t, ts in files]
    return spark.createDataFrame(rows, LANDED)


def text(doc, pretty=False) -> str:
    return json.dumps(doc, indent=2 if pretty else None, ensure_ascii=False)


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)
