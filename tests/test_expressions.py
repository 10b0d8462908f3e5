"""Hand-computed cases for the column expressions and small operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchside.functions.dates import parse_match_date, season_of_date
from pitchside.functions.paths import season_from_path, source_kind
from pitchside.functions.values import euro_value
from pitchside.operators import matches, pairs, teams
from pitchside.operators.market import implied_probabilities
from pitchside.operators.squads import injured_expr

D = dt.date


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_match_date(spark):
    raw = ["05/08/25", "05/08/2025", "2025-08-05", "2025-08-05 17:30:00", " 05/08/25 ", "TBD", "",
           "postponed", "31/02/2019", "2021-13-01", None, "??/??/??"]
    got = [r[0] for r in one_column(spark, raw, "d string").select(parse_match_date("d")).collect()]
    want = [D(2025, 8, 5)] * 5 + [None] * 7
    assert got == want


def test_season_of_date(spark):
    df = spark.createDataFrame([(D(2020, 7, 19),), (D(2020, 8, 1),), (D(1999, 12, 31),)], "d date")
    assert [r[0] for r in df.select(season_of_date("d")).collect()] == ["19-20", "20-21", "99-00"]


def test_season_from_path(spark):
    paths = ["boards/L1/top_scorers_15_16.csv", "seasons/L1/League Season 2526.csv",
             "seasons/L1/League Season 2015-2016.csv", "x/SP1.csv", "incoming/L1/batch_25_26_r09.csv",
             "seasons/L000042/Season 123.csv"]
    got = [r[0] for r in one_column(spark, paths, "p string").select(season_from_path("p")).collect()]
    assert got == ["15-16", "25-26", "15-16", "Unknown", "25-26", "Unknown"]


def test_derive_results_odd_scores(spark):
    lines = spark.createDataFrame(
        [("f", 1, "2-1"), ("f", 2, "1-"), ("f", 3, "3-3-1"), ("f", 4, "2 - 1"), ("f", 5, "x-y"),
         ("f", 6, "21"), ("f", 7, None)], "source_file string, line_no int, result string")
    got = {r.line_no: (r.home_goals, r.away_goals, r.ftr)
           for r in matches.derive_results(lines).collect()}
    assert got == {1: (2, 1, "H"), 2: (1, None, None), 3: (3, 3, "D"), 4: (2, 1, "H"),
                   5: (None, None, None), 6: (None, None, None)}


def test_euro_value(spark):
    raw = ["€40.00m", "€900k", "Unknown", "-", None, "€4.66m", "€330k"]
    got = [r[0] for r in one_column(spark, raw, "v string").select(euro_value("v")).collect()]
    assert got == pytest.approx([40_000_000.0, 900_000.0, 0.0, 0.0, 0.0, 4_660_000.0, 330_000.0])


def test_injury_flags(spark):
    returns = ["Unknown", "30/06/2026", "15/06/2026", "", "N/A", "soon", None, "UNKNOWN"]
    df = spark.createDataFrame([(1, r) for r in returns] + [(0, "Unknown")], "inj int, ret string")
    got = [r[0] for r in df.select(injured_expr(F.col("inj"), F.col("ret"), D(2026, 6, 15))).collect()]
    assert got == [True, True, False, False, False, True, False, True, False]


def test_market_probabilities(spark):
    df = spark.createDataFrame([(2.10, 3.40, 3.20), (None, None, None), (0.0, 3.0, 3.0)],
                               "B365H double, B365D double, B365A double")
    p = implied_probabilities()
    rows = df.select(p["H"], p["D"], p["A"]).collect()
    assert list(rows[0]) == pytest.approx([0.439774, 0.271625, 0.288601], abs=1e-6)
    assert list(rows[1]) == pytest.approx([0.428571, 0.285714, 0.285714], abs=1e-6)
    assert list(rows[2]) == [None, None, None]


def match_rows(spark, rows):
    """Made-up matches: (date, home, away, home goals, away goals)."""
    schema = ("league string, Date date, HomeTeam string, AwayTeam string, FTHG int, FTAG int, "
              "HS int, `AS` int, HST int, AST int, HC int, AC int, Home_PPDA double, Away_PPDA double")
    return spark.createDataFrame(
        [("L", d, h, a, hg, ag, None, None, None, None, None, None, None, None) for d, h, a, hg, ag in rows],
        schema)


def test_xg_and_tilt(spark):
    df = spark.createDataFrame([("L", D(2020, 8, 1), "A", "B", 1, 0, 12, 8, 5, 3, 6, 4, None, None)],
                               "league string, Date date, HomeTeam string, AwayTeam string, FTHG int, "
                               "FTAG int, HS int, `AS` int, HST int, AST int, HC int, AC int, "
                               "Home_PPDA double, Away_PPDA double")
    rows = teams.with_xg_tilt(teams.team_match_rows(df)).orderBy(F.desc("is_home")).collect()
    assert rows[0].xg == pytest.approx(2.29)
    assert rows[0].tilt == pytest.approx(0.6)
    assert rows[0].tilt + rows[1].tilt == pytest.approx(1.0)


def test_form_ema_worked_example(spark):
    # points 3, 0, 1, 3, 0 for club A
    results = [(3, 0), (0, 1), (1, 1), (2, 0), (0, 2)]
    rows = [(D(2020, 8, 1 + 7 * i), "A", f"X{i}", hg, ag) for i, (hg, ag) in enumerate(results)]
    form = teams.with_team_form(teams.team_match_rows(match_rows(spark, rows)))
    got = [r.ema_points for r in form.filter(F.col("team") == "A").orderBy("Date").collect()]
    assert got[0] is None
    assert got[1:] == pytest.approx([3, 2, 1.666667, 2.111111], abs=1e-6)


def test_reliability_ema_worked_example(spark):
    # clean sheets 1, 0, 0, 1 for club A
    results = [(1, 0), (0, 2), (1, 1), (0, 0)]
    rows = [(D(2020, 8, 1 + 7 * i), "A", f"X{i}", hg, ag) for i, (hg, ag) in enumerate(results)]
    form = teams.with_team_form(teams.team_match_rows(match_rows(spark, rows)))
    got = [r.clean_sheet_rate for r in form.filter(F.col("team") == "A").orderBy("Date").collect()]
    assert got[0] is None
    assert got[1:] == pytest.approx([1, 0.818182, 0.669421], abs=1e-6)


def test_running_head_to_head_worked_example(spark):
    rows = [(D(2020, 8, 1), "A", "B", 1, 0), (D(2020, 9, 1), "B", "A", 1, 1),
            (D(2020, 10, 1), "A", "B", 0, 2), (D(2020, 11, 1), "B", "A", None, None)]
    got = [r.h2h_home_win_rate for r in pairs.running_head_to_head(match_rows(spark, rows))
           .orderBy("Date").collect()]
    assert got == pytest.approx([0.5, 0.0, 0.5, 0.333333], abs=1e-6)


def test_rest_days_worked_example(spark):
    rows = [(D(2020, 8, 1), "A", "B", 1, 0), (D(2020, 8, 5), "C", "A", 1, 0), (D(2020, 8, 30), "A", "D", 1, 0)]
    got = [r.days_rest for r in teams.rest_days(match_rows(spark, rows)).filter(F.col("team") == "A")
           .orderBy("Date").collect()]
    assert got == [14, 4, 14]


def test_text_after_an_iso_date_must_be_a_time(spark):
    rows = spark.createDataFrame([("2020-01-01 junk",), ("2020-01-01 18:30:00",), ("2020-01-01T18:30Z",), ("2020-01-01",)], "d string")
    found = [r[0] for r in rows.select(parse_match_date("d")).collect()]
    assert found[0] is None and [str(x) for x in found[1:]] == ["2020-01-01"] * 3


def test_source_kind_ignores_case(spark):
    rows = spark.createDataFrame([("Seasons/L1/Season 2526.csv",), ("squads/L1/Club/Player_Data.csv",)], "p string")
    assert [r[0] for r in rows.select(source_kind("p")).collect()] == ["matches", "roster"]
