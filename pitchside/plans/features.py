"""The pre-match feature table: one lazy plan from match history to model rows.

Stage order: team rows -> club windows (form, reliability, rest, running
head-to-head) -> club look-ups (offense index, squad value, squad health) ->
fold to matches -> referee history -> market probabilities, differentials,
label -> drop incomplete rows.  All that belongs to a club is worked out while
its rows are together, so wide rows move only once, from clubs to matches.
Each club row says whether it is complete, so a job that reads few columns
moves only those.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.dates import season_of_date
from pitchside.operators.market import filled_odds, implied_probabilities
from pitchside.operators.matches import numbered
from pitchside.operators.pairs import club_h2h_expr
from pitchside.operators.ranking import exact_median
from pitchside.operators.referees import mean_values, referee_figures, with_fallbacks
from pitchside.operators.squads import DEFAULT_AS_OF, HEALTH_MEASURES, squad_health, squad_value
from pitchside.operators.teams import SIDE_FEATURES, fold_sides, team_form_table
from pitchside.sources.storage import materialize

KEY = ["league", "Date", "HomeTeam", "AwayTeam"]
HEALTH_SEASON = "25-26"
DEFAULT_SQUAD_VALUE = 100_000_000.0

# feature-table name suffix -> team-window column (xG conceded is the opponent's xG created)
FORM_FEATURES = [
    ("EMA_Points", "ema_points"), ("EMA_GS", "ema_gs"), ("EMA_GC", "ema_gc"),
    ("EMA_GoalDiff", "ema_goal_diff"), ("EMA_Shots", "ema_shots"),
    ("EMA_ShotsOnTarget", "ema_sot"), ("EMA_Corners", "ema_corners"),
    ("EMA_ShotsConceded", "ema_shots_conceded"), ("EMA_SOTConceded", "ema_sot_conceded"),
    ("EMA_CornersConceded", "ema_corners_conceded"), ("EMA_xG_Created", "ema_xg_created"),
    ("EMA_xG_Conceded", None), ("EMA_Field_Tilt", "ema_field_tilt"), ("EMA_PPDA", "ema_ppda"),
]
CONTEXT_FEATURES = ["Clean_Sheet_Rate", "FTS_Rate", "Squad_Value", "Expected_Offense", "Days_Rest"]
DIFFERENTIALS = [
    ("Form_Diff", "EMA_Points"), ("Offense_Diff", "Expected_Offense"), ("Rest_Diff", "Days_Rest"),
    ("xG_Form_Diff", "EMA_xG_Created"), ("PPDA_Diff", "EMA_PPDA"), ("Tilt_Diff", "EMA_Field_Tilt"),
    ("Value_Diff", "Squad_Value"), ("Missing_Key_Diff", "Missing_Key_Players"),
    ("Missing_Impact_Diff", "Missing_Impact_Pct"), ("Missing_Goals_Diff", "Missing_Goals_Pct"),
    ("Missing_Assists_Diff", "Missing_Assists_Pct"), ("Missing_NP_Goals_Diff", "Missing_NP_Goals_Pct"),
    ("Missing_Yellows_Diff", "Missing_Yellows_Pct"), ("Missing_Reds_Diff", "Missing_Reds_Pct"),
]
SIDES = ("Home", "Away")
IDENTITY = ["Date", "HomeTeam", "AwayTeam", "FTR", "Target", "Referee"]
ODDS = ["B365H", "B365D", "B365A"]
MARKET = ["Market_Prob_H", "Market_Prob_D", "Market_Prob_A"]
REFEREE = ["Ref_Avg_Cards", "Ref_Avg_Fouls", "Ref_Home_Win_Rate"]
FORM = [f"{s}_{n}" for s in SIDES for n, _ in FORM_FEATURES]
CONTEXT = [f"{s}_{n}" for s in SIDES for n in CONTEXT_FEATURES]
HEALTH = [f"{s}_{m}" for s in SIDES for m in HEALTH_MEASURES]
DIFFS = [d for d, _ in DIFFERENTIALS]
NUMERIC_FEATURES = ODDS + MARKET + REFEREE + FORM + CONTEXT + HEALTH + DIFFS + ["H2H_Home_Win_Rate"]
FEATURE_COLUMNS = IDENTITY + NUMERIC_FEATURES

CLUB_CONTEXT = ["Expected_Offense", "Squad_Value", *HEALTH_MEASURES]
CARRY = ["FTR", "Referee", "B365H", "B365D", "B365A"]


def team_side_features(matches: DataFrame) -> DataFrame:
    """Matches with each side's pre-match form, reliability and rest days.

    Columns ``home_<f>`` / ``away_<f>`` for every club-window feature.  One
    shuffle on club, one on the match.
    """
    matches = numbered(matches)
    return fold_sides(team_form_table(matches, carry=["match_id"]), SIDE_FEATURES, size=2 * matches.count())


def club_dimensions(players: DataFrame, boards_index: DataFrame,
                    as_of: dt.date | str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame, DataFrame, Column]:
    """Offense index, squad value, squad health and the squad-value fallback.

    All three are per-club aggregates (bounded by the number of clubs), so
    Spark may broadcast them when their measured size allows.
    """
    values = materialize(squad_value(players))
    health = materialize(squad_health(players, as_of))
    median = exact_median(values, "total_value")
    fallback = F.lit(DEFAULT_SQUAD_VALUE if median is None else median).cast("double")
    return materialize(boards_index), values, health, fallback


def club_context(offense: DataFrame, values: DataFrame, health: DataFrame) -> DataFrame:
    """One row per club with its squad value, its injury measures and its offense index by season."""
    known = offense.filter(F.col("season").isNotNull() & F.col("team").isNotNull())
    seasons = known.groupBy("team").agg(F.map_from_entries(F.collect_list(F.struct("season", "offense_index"))).alias("_offense"))
    injured = health.select(F.col("Team").alias("team"), F.struct(*HEALTH_MEASURES).alias("_health"))
    return seasons.join(values.select("team", F.col("total_value").alias("_value")), "team", "full").join(injured, "team", "full")


def with_club_context(rows: DataFrame, club: str, context: DataFrame, median_value: Column, prefix: str = "") -> DataFrame:
    """Rows with the context of the club named in a column, as of the season of their date."""
    season = season_of_date("Date")
    joined = rows.join(context.withColumnRenamed("team", club), club, "left")
    return joined.withColumns({
        f"{prefix}Expected_Offense": F.coalesce(F.col("_offense")[season], F.lit(0.0)),
        f"{prefix}Squad_Value": F.coalesce(F.col("_value"), median_value),
        **{f"{prefix}{m}": F.coalesce(F.when(season == HEALTH_SEASON, F.col(f"_health.{m}")), F.lit(0)) for m in HEALTH_MEASURES},
    }).drop("_offense", "_value", "_health")


def attach_club_context(matches: DataFrame, offense: DataFrame, values: DataFrame,
                        health: DataFrame, median_value: Column) -> DataFrame:
    """Each side's season offense index, squad value and current injury measures.

    Offense is looked up by (date season, club), a miss is 0.  Squad value by
    club, a miss takes the median club total.  Health applies only to the
    current season ('25-26'); other seasons and misses are 0.
    """
    context = club_context(offense, values, health)
    for side, club in (("Home", "HomeTeam"), ("Away", "AwayTeam")):
        matches = with_club_context(matches, club, context, median_value, f"{side}_")
    return matches


def _named_team_features(df: DataFrame) -> DataFrame:
    cols = {}
    for side, other in (("Home", "away"), ("Away", "home")):
        low = side.lower()
        for name, src in FORM_FEATURES:
            cols[f"{side}_{name}"] = (F.col(f"{other}_ema_xg_created") if src is None
                                      else F.col(f"{low}_{src}"))
        cols[f"{side}_Clean_Sheet_Rate"] = F.col(f"{low}_clean_sheet_rate")
        cols[f"{side}_FTS_Rate"] = F.col(f"{low}_fts_rate")
        cols[f"{side}_Days_Rest"] = F.col(f"{low}_days_rest")
        cols |= {f"{side}_{name}": F.col(f"{low}__{name}") for name in CLUB_CONTEXT}
    return df.withColumns(cols)


def differential_columns() -> dict[str, Column]:
    return {d: (F.col(f"Home_{src}") - F.col(f"Away_{src}")).cast("double") for d, src in DIFFERENTIALS}


def feature_rows(matches: DataFrame, offense: DataFrame, values: DataFrame, health: DataFrame,
                 median_value: Column) -> DataFrame:
    """Every match with all feature columns, before the final null filter.

    ``complete`` is false where a figure of either club is missing.
    """
    matches = numbered(matches)
    rows = team_form_table(matches, carry=["match_id", *CARRY]).withColumn("h2h", club_h2h_expr())
    rows = with_club_context(rows, "team", club_context(offense, values, health), median_value, "_")
    sides = SIDE_FEATURES + [f"_{name}" for name in CLUB_CONTEXT]
    figures = [F.col(c).cast("double") for c in sides]
    complete = functools.reduce(Column.__and__, [x.isNotNull() & ~F.isnan(x) for x in figures])
    df = fold_sides(rows.withColumn("complete", complete), [*sides, "complete", "h2h"], carry=CARRY,
                    size=2 * matches.count())
    df = df.withColumn("complete", F.col("home_complete") & F.col("away_complete"))
    df = df.withColumnRenamed("home_h2h", "H2H_Home_Win_Rate")
    df = with_fallbacks(df.join(referee_figures(matches), "match_id", "left"), mean_values(matches))
    df = df.withColumnsRenamed({"ref_avg_cards": "Ref_Avg_Cards", "ref_avg_fouls": "Ref_Avg_Fouls",
                                "ref_home_win_rate": "Ref_Home_Win_Rate"})
    df = _named_team_features(df)
    odds = filled_odds()
    probs = implied_probabilities()
    df = df.withColumns({"B365H": odds["H"], "B365D": odds["D"], "B365A": odds["A"]})
    df = df.withColumns({"Market_Prob_H": probs["H"], "Market_Prob_D": probs["D"],
                         "Market_Prob_A": probs["A"]})
    df = df.withColumns(differential_columns())
    df = df.withColumn("Target", F.when(F.col("FTR") == "H", 2).when(F.col("FTR") == "D", 1).otherwise(0))
    return df.withColumn("Referee", F.coalesce(F.col("Referee"), F.lit("Unknown")))


def build_feature_table(matches: DataFrame, offense: DataFrame, values: DataFrame,
                        health: DataFrame, median_value: Column) -> DataFrame:
    """The model-ready table: league plus the 82 feature-table columns.

    Rows with any null among the 82 columns are dropped, which removes each
    club's first match, unplayed matches and matches with a zero odd.
    """
    df = feature_rows(matches, offense, values, health, median_value)
    of_match = IDENTITY + ODDS + MARKET + REFEREE + ["H2H_Home_Win_Rate"]
    return df.filter("complete").dropna(subset=of_match).select("league", *FEATURE_COLUMNS)
