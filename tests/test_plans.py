"""Physical-plan checks: no Python row UDFs, no cartesian products, no global windows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchside.operators import dealing, enrich, matches, pairs, teams
from pitchside.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


GLOBAL_WINDOW = re.compile(r"Window \[[^\[\]]*\], \[[^\[\]]*\]$", re.M)


def windows_without_keys(df) -> list[str]:
    """Windows over all rows, apart from those over one row per partition of a ranking."""
    return [w for w in GLOBAL_WINDOW.findall(plan_text(df)) if "_pid" not in w]


def enriched_by_referees(spark, root):
    return enrich.enrich_referees(jobs.match_history(spark, root), jobs.referee_days(spark, root))


def enriched_by_pressing(spark, root):
    return enrich.enrich_pressing(jobs.match_history(spark, root), jobs.pressing_log(spark, root))


@pytest.mark.parametrize("job", [jobs.team_form_ema, jobs.referee_form_ema, jobs.running_head_to_head,
                                 enriched_by_referees, enriched_by_pressing, jobs.match_history,
                                 jobs.feature_plan])
def test_plan_shape(spark, data_root, job):
    df = job(spark, f"{data_root}/sf0.001")
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert windows_without_keys(df) == []


def test_a_window_without_keys_is_found(spark):
    over_all = Window.orderBy("id")
    assert windows_without_keys(spark.range(5).withColumn("n", F.row_number().over(over_all)))
    by_key = Window.partitionBy(F.col("id") % 2).orderBy("id")
    assert not windows_without_keys(spark.range(5).withColumn("n", F.row_number().over(by_key)))


def test_history_scan_prunes_and_pushes(spark, data_root):
    plan = plan_text(jobs.match_history(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [Or(StringStartsWith(source_file,seasons/)" in plan
    assert "HTHG" not in plan


def test_reduced_logs_are_not_collected_on_the_driver(spark):
    day = dt.date(2025, 9, 1)
    played = spark.createDataFrame([("l", day, "a", "b", "old", 1.0, 1.0)],
                                    "league string, Date date, HomeTeam string, AwayTeam string, Referee string, Home_PPDA double, Away_PPDA double")
    seen = spark.createDataFrame([("l", day, "a", "b", "f", 2, "new")],
                                 "league string, Date date, HomeTeam string, AwayTeam string, source_file string, line_no int, Referee string")
    log = spark.createDataFrame([(1, "l", "a", dt.datetime(2025, 9, 2), 0, 0, "h", 8.0, 9.0)],
                                "payload_id int, league string, team string, ts timestamp_ntz, team_pos int, item_pos int, h_a string, ppda double, oppda double")
    by_day = enrich.referee_by_day(seen)
    for joined, column, value in ((enrich.enrich_referees(played, by_day), "Referee", "new"),
                                  (enrich.enrich_pressing(played, log), "Home_PPDA", 8.0),
                                  (enrich.enrich_pressing_log_referees(log, by_day), "referee", "new")):
        assert "Broadcast" not in plan_text(joined)
        assert [row[column] for row in joined.collect()] == [value]


def test_match_lines_are_dealt_before_they_are_merged(spark):
    columns = "league string, Date date, HomeTeam string, AwayTeam string, source_file string, line_no int, landed_at timestamp_ntz"
    at = dt.datetime(2025, 9, 2)
    lines = [("l", dt.date(2025, 9, 1), "a", "b", file, n, at) for file, n in (("incoming/l/x.csv", 2), ("seasons/l/y.csv", 3), ("seasons/l/y.csv", 2))]
    merged = matches.merge_match_lines(spark.createDataFrame(lines, columns))
    before_shuffle = plan_text(merged).split("Exchange")[-1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
    assert [(row.source_file, row.line_no) for row in merged.collect()] == [("seasons/l/y.csv", 2)]


def test_match_lines_bring_only_columns_that_are_read(spark, data_root):
    dealt = plan_text(jobs.match_history(spark, f"{data_root}/sf0.001").select("Referee")).split("Exchange")[1]
    assert "Referee#" in dealt and not re.search(r"\b(HS|B365H|Home_PPDA)#", dealt)


def test_feature_rows_move_from_clubs_to_matches_once(spark, data_root):
    def shuffles(df) -> list[str]:
        return re.findall(r"Exchange hashpartitioning\((\w+)#", plan_text(df))

    found = shuffles(jobs.feature_plan(spark, f"{data_root}/sf0.001"))
    assert "match_id" in found and not {"HomeTeam", "AwayTeam", "league", "_season"} & set(found)


def test_head_to_head_of_club_rows_equals_that_of_matches(spark):
    # one meeting of a club with itself, as a wrong alias can make it
    played = [("a", "b", 2, 1), ("b", "a", 0, 0), ("a", "a", 1, 0), ("b", "a", 3, 0), ("a", "a", 0, 2), ("a", "b", None, None), ("a", "a", 1, 1), ("b", "a", 1, 0)]
    rows = [("l", dt.date(2025, 9, n + 1), *match, n) for n, match in enumerate(played)]
    fixtures = spark.createDataFrame(rows, "league string, Date date, HomeTeam string, AwayTeam string, FTHG int, FTAG int, match_id long")
    missing = matches.COUNTS + matches.PPDA
    clubs = teams.team_match_rows(fixtures.withColumns({c: F.lit(None).cast("int") for c in missing}), ["match_id"])
    ours = clubs.withColumn("rate", pairs.club_h2h_expr()).filter("is_home").select("Date", "rate")
    expected = pairs.running_head_to_head(fixtures).select("Date", "h2h_home_win_rate")
    assert dict(ours.collect()) == dict(expected.collect())


def test_large_tables_are_dealt_into_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_PART", 20)
    day, at = dt.date(2025, 9, 1), dt.datetime(2025, 9, 2)
    lines = spark.createDataFrame([("l", day, f"a{n}", f"b{n}", "seasons/l/y.csv", n, at) for n in range(400)],
                                  "league string, Date date, HomeTeam string, AwayTeam string, source_file string, line_no int, landed_at timestamp_ntz")
    clubs = spark.createDataFrame([("l", day, f"a{n}", "b", True, *[1] * 11, False, False) for n in range(400)],
                                  "league string, Date date, team string, opponent string, is_home boolean, gf int, ga int, shots int, sot int, corners int, "
                                  "shots_against int, sot_against int, corners_against int, ppda int, points int, goal_diff int, clean_sheet boolean, failed_to_score boolean")
    sides = clubs.withColumn("match_id", F.monotonically_increasing_id())
    for made in (matches.merge_match_lines(lines, 400), teams.with_team_form(clubs, 400), teams.fold_sides(sides, ["points"], size=400)):
        parts = [row["count"] for row in made.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(parts) == 400 and len(parts) >= 15
