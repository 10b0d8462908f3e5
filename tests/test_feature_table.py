"""The feature table agrees with the jobs it is assembled from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchside.plans import features, jobs

KEY = ["league", "Date", "HomeTeam", "AwayTeam"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def table(spark, folder):
    return jobs.build_feature_table(spark, folder).cache()


def mismatches(joined, pairs):
    cond = None
    for a, b in pairs:
        bad = ~F.coalesce(F.abs(F.col(a) - F.col(b)) <= 1e-9, F.col(a).isNull() & F.col(b).isNull())
        cond = bad if cond is None else cond | bad
    return joined.filter(cond).count()


def test_columns_and_order(table):
    assert table.columns == ["league", *features.FEATURE_COLUMNS]
    assert len(features.FEATURE_COLUMNS) == 82


def test_side_form_matches_team_windows(spark, folder, table):
    form = jobs.team_form_ema(spark, folder)
    home = form.filter("is_home").select(F.col("league"), "Date", F.col("team").alias("HomeTeam"),
                                         F.col("opponent").alias("AwayTeam"),
                                         F.col("ema_points").alias("h_pts"), F.col("ema_ppda").alias("h_ppda"),
                                         F.col("ema_xg_created").alias("h_xg"))
    away = form.filter("not is_home").select("league", "Date", F.col("team").alias("AwayTeam"),
                                             F.col("opponent").alias("HomeTeam"),
                                             F.col("ema_points").alias("a_pts"), F.col("ema_xg_created").alias("a_xg"))
    j = table.join(home, KEY).join(away, KEY)
    assert j.count() == table.count()
    assert mismatches(j, [("Home_EMA_Points", "h_pts"), ("Home_EMA_PPDA", "h_ppda"), ("Away_EMA_Points", "a_pts"),
                          ("Home_EMA_xG_Conceded", "a_xg"), ("Away_EMA_xG_Conceded", "h_xg")]) == 0


def test_match_level_features_match_their_jobs(spark, folder, table):
    def prefixed(df):
        return df.select(*KEY, *[F.col(c).alias(f"x_{c}") for c in df.columns if c not in KEY])
    ref = jobs.referee_form_ema(spark, folder).join(jobs.referee_home_bias(spark, folder), KEY)
    h2h = jobs.running_head_to_head(spark, folder)
    market = jobs.market_probabilities(spark, folder)
    ctx = jobs.attach_club_context(spark, folder)
    j = table
    for part in (ref, h2h, market, ctx):
        j = j.join(prefixed(part), KEY)
    assert j.count() == table.count()
    assert mismatches(j, [("Ref_Avg_Cards", "x_ref_avg_cards"), ("Ref_Avg_Fouls", "x_ref_avg_fouls"),
                          ("Ref_Home_Win_Rate", "x_ref_home_win_rate"),
                          ("H2H_Home_Win_Rate", "x_h2h_home_win_rate"),
                          ("Market_Prob_H", "x_market_prob_h"), ("Market_Prob_A", "x_market_prob_a"),
                          ("Home_Expected_Offense", "x_home_expected_offense"),
                          ("Away_Squad_Value", "x_away_squad_value"),
                          ("Home_Missing_Impact_Pct", "x_home_missing_impact_pct")]) == 0


def test_differentials_and_labels(spark, folder, table):
    diffs = jobs.match_differentials(spark, folder)
    j = table.select(*KEY, "Home_EMA_Points", "Away_EMA_Points", "Home_Days_Rest", "Away_Days_Rest") \
        .join(diffs.select(*KEY, "Form_Diff", "Rest_Diff"), KEY)
    assert j.filter(F.abs(F.col("Form_Diff") - (F.col("Home_EMA_Points") - F.col("Away_EMA_Points"))) > 1e-12
                    ).count() == 0
    assert j.filter(F.col("Rest_Diff") != F.col("Home_Days_Rest") - F.col("Away_Days_Rest")).count() == 0
    labels = jobs.label_matches(spark, folder)
    assert labels.filter("in_features").count() == table.count()
    assert labels.filter("in_features and not has_result").count() == 0


def test_latest_team_state_is_the_last_row(spark, folder, table):
    state = jobs.latest_team_state(spark, folder).toPandas().set_index("team")
    pdf = table.toPandas().sort_values(["Date", "HomeTeam", "AwayTeam", "league"])
    for team, row in state.iloc[:10].iterrows():
        rows = pdf[(pdf.HomeTeam == team) | (pdf.AwayTeam == team)]
        last = rows.iloc[-1]
        side = "Home" if last.HomeTeam == team else "Away"
        assert row.last_date == last.Date
        assert row.ema_points == pytest.approx(last[f"{side}_EMA_Points"])
        assert row.squad_value == pytest.approx(last[f"{side}_Squad_Value"])
