"""Jobs store their tables, and referee histories and medians are right on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchside.operators import pairs, referees, squads
from pitchside.operators.ranking import exact_median
from pitchside.plans import jobs
from pitchside.sources.storage import drop_materialized, materialize
from pitchside.sources.tables import Landed


@pytest.mark.parametrize("job, name", [
    (jobs.append_incoming_matches, "matches"), (jobs.quarantine_match_lines, "quarantine"),
    (jobs.ingest_leaderboards, "boards"), (jobs.ingest_rosters, "squad_players"),
    (jobs.build_squad_health, "squad_health"), (jobs.enrich_pressing_log_referees, "pressing_log_with_referees")])
def test_a_rerun_replaces_the_stored_table(spark, data_root, job, name):
    root = f"{data_root}/sf0.001"
    first = job(spark, root).count()
    again = job(spark, root)
    kept = jobs.match_store(spark, root).read(name).select(*again.columns)
    assert first == again.count() == kept.count()
    assert again.exceptAll(kept).count() == 0


def test_edits_are_stored_with_health_and_ignored_ones_are_counted(spark, data_root):
    root = f"{data_root}/sf0.001"
    edited = jobs.apply_roster_edits(spark, root)
    assert edited.filter("edited").count() > 0
    players = jobs.match_store(spark, root).read("squad_players")
    health = jobs.match_store(spark, root).read("squad_health")
    assert health.count() == players.select("team").distinct().count()
    assert jobs.match_store(spark, root).read("ignored_edits").count() == 1


def test_a_refresh_stores_and_exports_all_tables(spark, data_root):
    root = f"{data_root}/sf0.001"
    rows = {r.table_name: r.rows for r in jobs.refresh_match_store(spark, root).collect()}
    store, landed = jobs.match_store(spark, root), Landed(spark, root)
    assert set(rows) == set(jobs.STORED_TABLES) and 0 < rows["features"] <= rows["matches"]
    assert rows["scorers"] == landed.scorer_rows.count() and rows["assists"] == landed.assist_rows.count()
    assert rows["squad_players"] == landed.roster_rows.count()
    edited = store.read("squad_players").filter("edited")
    assert edited.count() > 0
    assert store.read("squad_health").exceptAll(squads.squad_health(store.read("squad_players"))).count() == 0
    earlier = store.read("matches")
    assert {r.table_name: r.rows for r in jobs.refresh_match_store(spark, root).collect()} == rows
    assert earlier.exceptAll(store.read("matches")).count() == 0
    for name in jobs.EXPORTED:
        exported = dict(store.entries()[name], path=f"{store.folder}/nowhere")
        assert store._read(exported).exceptAll(store.read(name)).count() == 0


def test_a_failed_refresh_leaves_the_tables_before_it(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.001"
    jobs.append_incoming_matches(spark, root)
    before = jobs.match_store(spark, root).entries()
    monkeypatch.setattr(jobs.squads, "squad_health", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.refresh_match_store(spark, root)
    assert jobs.match_store(spark, root).entries() == before


def test_queries_bind_parameters_as_values(spark, data_root):
    root = f"{data_root}/sf0.001"
    found = jobs.query_match_store(spark, root).collect()
    matches = jobs.match_store(spark, root).read("matches").filter("season = '25-26' AND FTR IS NOT NULL")
    assert sum(r.matches for r in found) == matches.count() > 0
    assert all(r.home_wins + r.draws + r.away_wins == r.matches for r in found)
    for season in ("25-26' OR '1'='1", "'; DROP VIEW matches; --", None):
        assert jobs.query_match_store(spark, root, parameters={"season": season}).count() == 0
    assert not spark.catalog.tableExists("matches")


def test_both_enrichments_land_in_the_match_table(spark, data_root):
    root = f"{data_root}/sf0.001"
    rows = jobs.append_incoming_matches(spark, root).count()
    pressed, reffed = jobs.enrich_pressing(spark, root), jobs.enrich_referees(spark, root)
    matches = jobs.match_store(spark, root).read("matches")
    assert matches.count() == rows and matches.filter("season IS NULL").count() == 0
    assert pressed.exceptAll(matches.select(*pressed.columns)).count() == 0
    assert reffed.exceptAll(matches.select(*reffed.columns)).count() == 0


def test_past_meetings_count_result_letters(spark):
    """Made-up matches, one with a result letter and no goals, one with goals and no letter."""
    day = dt.date(2024, 9, 1)
    rows = [("L1", day, "A", "B", "H", None, None), ("L1", day, "B", "A", None, 0, 3), ("L1", day, "B", "A", "A", 1, 2), ("L1", day, "A", "B", "D", 1, 1)]
    matches = spark.createDataFrame(rows, "league string, Date date, HomeTeam string, AwayTeam string, FTR string, FTHG int, FTAG int")
    fixtures = spark.createDataFrame([(1, "A", "B"), (2, "B", "A"), (3, "A", "C")], "request_id bigint, home_team string, away_team string")
    found = {r.request_id: (r.meetings, r.h2h_home_win_rate) for r in pairs.head_to_head_rates(fixtures, matches).collect()}
    assert found == {1: (4, 0.5), 2: (4, 0.0), 3: (0, 0.5)}


def test_fixtures_need_a_stored_model(spark, tmp_path):
    with pytest.raises(RuntimeError, match="train_outcome_model"):
        jobs.score_fixtures(spark, str(tmp_path))


def test_referee_history(spark):
    """Made-up matches with 4, 6 and 2 cards; two of them on one day in different leagues."""
    day = dt.date(2024, 9, 1)
    rows = [("L1", day, "A", "B", "Ref", 4, "H"), ("L2", day, "C", "D", "Ref", 6, "A"),
            ("L1", day + dt.timedelta(7), "B", "A", "Ref", 2, "D"), ("L1", day, "E", "F", "Other", 9, "H"),
            ("L1", day, "G", "H", None, 1, "D")]
    zeros = [F.lit(0).alias(c) for c in ("AY", "HR", "AR", "HF", "AF")]
    matches = spark.createDataFrame(
        rows, "league string, Date date, HomeTeam string, AwayTeam string, Referee string, HY int, FTR string"
    ).select("*", *zeros)
    got = {r.HomeTeam: (r.ref_avg_cards, r.ref_home_win_rate) for r in referees.referee_tendencies(matches).collect()}
    means = (22 / 5, 2 / 5)
    assert got["A"] == got["E"] == got["G"] == pytest.approx(means)
    assert got["C"] == pytest.approx((4.0, 1.0))
    assert got["B"] == pytest.approx((4 * 19 / 21 + 6 * 2 / 21, 0.5))


@pytest.mark.parametrize("values, median", [([3, 1, 2], 2.0), ([4, 1, None, 2, 3], 2.5), ([None], None)])
def test_median(spark, values, median):
    assert exact_median(spark.createDataFrame([(v,) for v in values], "x int"), "x") == median


def test_materialized_tables_can_be_dropped(spark):
    path = materialize(spark.range(3)).inputFiles()[0]
    drop_materialized(spark)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)
