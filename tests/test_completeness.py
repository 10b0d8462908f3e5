"""Matches that a season lacks, on a made-up league of three clubs."""

from __future__ import annotations

import datetime as dt

from pitchside.operators.completeness import audit_season_completeness

SCHEMA = "league string, Date date, HomeTeam string, AwayTeam string, source_file string, line_no int"
FILE = "seasons/x/League Season 2425.csv"


def _audit(spark, history, lines):
    aliases = spark.createDataFrame([("x", "matches", c, c) for c in ("Málaga", "Betis", "Eibar")],
                                    "league string, source string, spelling string, canonical string")
    found = audit_season_completeness(spark.createDataFrame(history, SCHEMA), spark.createDataFrame(lines, SCHEMA), aliases)
    return {(r.home_team, r.away_team): (r.season, r.status, r.source_file, r.line_no) for r in found.collect()}


def test_missing_matches_and_where_they_may_be(spark):
    day = dt.date(2024, 9, 1)
    history = [("x", day, "Málaga", "Betis", FILE, 1), ("x", day, "Betis", "Eibar", FILE, 2),
               ("x", day, "BETIS", "Málaga", FILE, 4), ("x", day, "BETIS", "Málaga", FILE, 3),
               ("x", dt.date(2025, 9, 1), "Eibar", "Betis", FILE, 5), ("x", day, "Unlisted", "Betis", FILE, 6)]
    lines = [("x", None, "Eibar", "Betis", FILE, 9), ("x", None, "Eibar", "Betis", FILE, 8), ("x", None, "Betis", "Málaga", FILE, 7),
             ("x", None, "Eibar", "Málaga", "seasons/x/League Season 2324.csv", 1), ("x", None, None, "Málaga", FILE, 10)]
    want = {("Betis", "Málaga"): ("24-25", "other spelling", FILE, 3), ("Eibar", "Málaga"): ("24-25", "missing", None, None),
            ("Málaga", "Eibar"): ("24-25", "missing", None, None)}
    got = _audit(spark, history, lines + lines)
    assert got.pop(("Betis", "Eibar")) == ("25-26", "missing", None, None)  # the first season has this match
    assert got.pop(("Eibar", "Betis")) == ("24-25", "bad date", FILE, 8)
    assert got == want


def test_no_history_lacks_nothing(spark):
    assert _audit(spark, [], []) == {}
