"""Laws the jobs must keep on the given tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchside.operators import matches, teams
from pitchside.plans import jobs
from pitchside.sources.tables import Landed

KEY = ["league", "Date", "HomeTeam", "AwayTeam"]


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_append_is_idempotent(spark, small):
    t = Landed(spark, small)
    lines = matches.ingest_season_files(t.season_rows, t.team_aliases)
    once = matches.append_incoming_matches(lines)
    again = matches.append_incoming_matches(lines.unionByName(lines))
    assert once.count() == once.select(*KEY).distinct().count()
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_enrichments_keep_row_count(spark, small):
    h = jobs.match_history(spark, small).count()
    assert jobs.enrich_pressing(spark, small).count() == h
    assert jobs.enrich_referees(spark, small).count() == h
    log = jobs.flatten_pressing_payloads_job(spark, small).count()
    assert jobs.enrich_pressing_log_referees(spark, small).count() == log


def test_probabilities_sum_to_one(spark, small):
    p = jobs.market_probabilities(spark, small).filter(F.col("market_prob_h").isNotNull())
    worst = p.select(F.max(F.abs(F.col("market_prob_h") + F.col("market_prob_d")
                                 + F.col("market_prob_a") - 1))).first()[0]
    assert worst < 1e-12


def test_tilt_sides_sum_to_one(spark, small):
    t = jobs.field_tilt(spark, small)
    sums = t.groupBy("league", "Date", F.least("team", "opponent"), F.greatest("team", "opponent")) \
        .agg(F.sum("tilt").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-12).count() == 0


def test_later_match_never_changes_earlier_form(spark, small):
    h = jobs.match_history(spark, small).cache()
    last = h.agg(F.max("Date")).first()[0]
    changed = h.withColumn("FTHG", F.when(F.col("Date") == last, F.lit(9)).otherwise(F.col("FTHG")))
    before = teams.with_team_form(teams.team_match_rows(h)).filter(F.col("Date") < last)
    after = teams.with_team_form(teams.team_match_rows(changed)).filter(F.col("Date") < last)
    assert before.exceptAll(after).count() == 0


def test_form_survives_repartitioning(spark, small):
    h = jobs.match_history(spark, small)
    a = teams.with_team_form(teams.team_match_rows(h))
    b = teams.with_team_form(teams.team_match_rows(h.repartition(3, "HomeTeam")))
    cols = ["team", "Date", "opponent", "is_home", "ema_points", "ema_ppda", "fts_rate"]
    rounded = [F.round(c, 9).alias(c) if c.startswith("ema") or c.endswith("rate") else F.col(c) for c in cols]
    assert a.select(*rounded).exceptAll(b.select(*rounded)).count() == 0


def test_pair_records_are_mirrored(spark, small):
    r = jobs.pair_records(spark, small)
    m = r.alias("a").join(r.alias("b"), (F.col("a.team") == F.col("b.opponent"))
                          & (F.col("a.opponent") == F.col("b.team")))
    bad = m.filter((F.col("a.meetings") != F.col("b.meetings")) | (F.col("a.draws") != F.col("b.draws"))
                   | (F.col("a.wins") != F.col("b.losses")))
    assert bad.count() == 0 and m.count() == r.count()


def test_feature_table_has_no_nulls_and_keys_are_unique(spark, small):
    ft = jobs.build_feature_table(spark, small)
    n = ft.count()
    assert n > 0
    assert ft.select(*KEY).distinct().count() == n
    assert ft.dropna().count() == n
    assert len(ft.columns) == 83
