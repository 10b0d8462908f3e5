"""Every job as a function of (spark, data folder).

Each function reads the raw tables it needs from the folder, composes the
operators into one plan and returns a DataFrame.  Jobs whose result is a
table of the match store write it there and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.paths import league_of, season_from_path, source_kind
from pitchside.operators import completeness, enrich, leaderboards, matches, pairs, referees, squads, standings, teams
from pitchside.plans import features, scoring, training
from pitchside.sources.match_store import MatchStore
from pitchside.sources.pressing import PRESSING_LOG_COLUMNS, flatten_pressing_payloads
from pitchside.sources.sinks import table_exists, write_table
from pitchside.sources.storage import dataset_store, materialize
from pitchside.sources.tables import Landed

KEY = ["league", "Date", "HomeTeam", "AwayTeam"]


# ---------------------------------------------------------------- shared inputs

def match_history(spark: SparkSession, root: str) -> DataFrame:
    """Merged match history: season files plus incoming batches, one row per match."""
    t = Landed(spark, root)
    return matches.history(t.season_rows, t.team_aliases)


def conformed_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return matches.ingest_season_files(t.season_rows, t.team_aliases)


def player_table(spark: SparkSession, root: str) -> DataFrame:
    return squads.ingest_rosters(Landed(spark, root).roster_rows)


def board_table(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return leaderboards.ingest_leaderboards(t.scorer_rows, t.assist_rows, t.team_aliases)


def pressing_log(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return enrich.mapped_pressing_log(flatten_pressing_payloads(t.pressing_payloads), t.team_aliases)


def referee_days(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return enrich.referee_by_day(enrich.prepared_referee_log(t.referee_log, t.team_aliases))


def feature_inputs(spark: SparkSession, root: str, as_of: dt.date | str = squads.DEFAULT_AS_OF):
    players = materialize(player_table(spark, root))
    offense = leaderboards.offense_index(board_table(spark, root))
    return features.club_dimensions(players, offense, as_of)


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """Merged match history, computed once and cut from its lineage."""
    return materialize(match_history(spark, root))


def feature_plan(spark: SparkSession, root: str,
                 as_of: dt.date | str = squads.DEFAULT_AS_OF,
                 history: DataFrame | None = None) -> DataFrame:
    """The model-ready feature table (league plus 82 columns), not yet computed."""
    offense, values, health, median = feature_inputs(spark, root, as_of)
    h = history if history is not None else match_history(spark, root)
    return features.build_feature_table(h, offense, values, health, median)


def feature_table(spark: SparkSession, root: str,
                  as_of: dt.date | str = squads.DEFAULT_AS_OF,
                  history: DataFrame | None = None) -> DataFrame:
    """The model-ready feature table, materialized for jobs that read all of it more than once."""
    return materialize(feature_plan(spark, root, as_of, history))


def feature_columns(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Some columns of the feature table, materialized; no others are moved or written."""
    return materialize(feature_plan(spark, root).select(*columns))


def feature_clubs(spark: SparkSession, root: str, history: DataFrame | None = None) -> DataFrame:
    """Every club of the feature table."""
    rows = feature_plan(spark, root, history=history)
    return materialize(rows.select(F.explode(F.array("HomeTeam", "AwayTeam")).alias("team")).distinct())


def match_store(spark: SparkSession, root: str) -> MatchStore:
    """The stored tables of a data folder."""
    return MatchStore(spark, f"{dataset_store(spark, root)}/tables")


def stored(spark: SparkSession, root: str, name: str, table: DataFrame,
           partition_by: list[str] | None = None) -> DataFrame:
    """Write a table under its name, replacing its predecessor, and read it back."""
    return match_store(spark, root).replace(name, table, partition_by)


# ---------------------------------------------------------------- ingestion

def ingest_season_files(spark: SparkSession, root: str) -> DataFrame:
    """Conformed match lines, stored by season; lines that can't become matches go to quarantine."""
    quarantine_match_lines(spark, root)
    lines = matches.season_of_matches(conformed_lines(spark, root))
    return stored(spark, root, "match_lines", lines, ["season"]).drop("season")


def quarantine_match_lines(spark: SparkSession, root: str) -> DataFrame:
    return stored(spark, root, "quarantine", matches.quarantine_match_lines(Landed(spark, root).season_rows))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    return matches.normalize_dates(Landed(spark, root).season_rows)


def derive_results(spark: SparkSession, root: str) -> DataFrame:
    return matches.derive_results(Landed(spark, root).season_rows)


def canonicalize_teams(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return matches.canonicalize_teams(t.season_rows, t.team_aliases)


def list_source_files(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    paths = None
    for df in (t.season_rows, t.scorer_rows, t.assist_rows, t.roster_rows, t.referee_log):
        p = df.select("source_file")
        paths = p if paths is None else paths.unionByName(p)
    return (paths.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
            .select("source_file", source_kind("source_file").alias("kind"),
                    league_of("source_file").alias("league"), "rows"))


def season_from_path_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    paths = (t.season_rows.select("source_file").unionByName(t.scorer_rows.select("source_file"))
             .unionByName(t.assist_rows.select("source_file")).distinct())
    return paths.select("source_file", season_from_path("source_file").alias("season"))


def append_incoming_matches(spark: SparkSession, root: str) -> DataFrame:
    return stored(spark, root, "matches", match_history(spark, root))


def incoming_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    lines = matches.ingest_season_files(t.season_rows, t.team_aliases)
    return matches.incoming_overlap_report(lines, matches.append_incoming_matches(lines), t.season_rows)


def audit_season_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Matches that each league's season lacks, with the landed line that may hold them."""
    t = Landed(spark, root)
    lines = matches.conform_lines(t.season_rows, t.team_aliases)
    return completeness.audit_season_completeness(stored_history(spark, root), lines, t.team_aliases)


def assign_season(spark: SparkSession, root: str) -> DataFrame:
    return matches.assign_season(match_history(spark, root))


def list_referees(spark: SparkSession, root: str) -> DataFrame:
    return matches.list_referees(match_history(spark, root))


def ingest_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    return stored(spark, root, "boards", board_table(spark, root), ["kind"])


def offense_index(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.offense_index(board_table(spark, root))


def leaderboard_unmatched_teams(spark: SparkSession, root: str) -> DataFrame:
    return leaderboards.leaderboard_unmatched_teams(board_table(spark, root), match_history(spark, root))


def flatten_pressing_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    log = flatten_pressing_payloads(Landed(spark, root).pressing_payloads)
    log = stored(spark, root, "pressing_log", log)
    return log.orderBy("payload_id", "team_pos", "item_pos").select(*PRESSING_LOG_COLUMNS)


# ---------------------------------------------------------------- club rows and windows

def team_match_rows(spark: SparkSession, root: str) -> DataFrame:
    return teams.team_match_rows(match_history(spark, root))


def xg_proxy(spark: SparkSession, root: str) -> DataFrame:
    rows = teams.team_match_rows(match_history(spark, root))
    return rows.select(*teams.TEAM_KEY, teams.xg_expr().alias("xg"))


def field_tilt(spark: SparkSession, root: str) -> DataFrame:
    rows = teams.team_match_rows(match_history(spark, root))
    return rows.select(*teams.TEAM_KEY, teams.tilt_expr().alias("tilt"))


def club_form(spark: SparkSession, root: str) -> DataFrame:
    """Club rows of the match history with their form and reliability averages."""
    landed = Landed(spark, root).season_rows.count()
    return teams.with_team_form(teams.team_match_rows(match_history(spark, root)), 2 * landed)


def team_form_ema(spark: SparkSession, root: str) -> DataFrame:
    rows = club_form(spark, root)
    return rows.select(*teams.TEAM_KEY, *teams.FORM_SERIES)


def team_reliability_ema(spark: SparkSession, root: str) -> DataFrame:
    rows = club_form(spark, root)
    return rows.select(*teams.TEAM_KEY, *teams.RELIABILITY_SERIES)


def rest_days(spark: SparkSession, root: str) -> DataFrame:
    return teams.rest_days(match_history(spark, root))


def attach_team_form(spark: SparkSession, root: str) -> DataFrame:
    folded = features.team_side_features(match_history(spark, root))
    return folded.select(
        *KEY, "home_ema_points", "away_ema_points", "home_ema_xg_created", "away_ema_xg_created",
        F.col("away_ema_xg_created").alias("home_ema_xg_conceded"),
        F.col("home_ema_xg_created").alias("away_ema_xg_conceded"),
        "home_clean_sheet_rate", "away_clean_sheet_rate", "home_days_rest", "away_days_rest")


def running_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return pairs.running_head_to_head(match_history(spark, root))


def pair_records(spark: SparkSession, root: str) -> DataFrame:
    return pairs.pair_records(match_history(spark, root))


def referee_form_ema(spark: SparkSession, root: str) -> DataFrame:
    out = referees.referee_tendencies(match_history(spark, root))
    return out.select(*KEY, "ref_avg_cards", "ref_avg_fouls")


def referee_home_bias(spark: SparkSession, root: str) -> DataFrame:
    out = referees.referee_tendencies(match_history(spark, root))
    return out.select(*KEY, "ref_home_win_rate")


def referee_global_means(spark: SparkSession, root: str) -> DataFrame:
    return referees.global_means(match_history(spark, root))


def market_probabilities(spark: SparkSession, root: str) -> DataFrame:
    from pitchside.operators.market import implied_probabilities
    p = implied_probabilities()
    return match_history(spark, root).select(*KEY, p["H"].alias("market_prob_h"),
                                             p["D"].alias("market_prob_d"), p["A"].alias("market_prob_a"))


def label_matches(spark: SparkSession, root: str) -> DataFrame:
    h = matches.numbered(match_history(spark, root))
    present = feature_plan(spark, root, history=h).select(*KEY).withColumn("in_features", F.lit(True))
    return (matches.label_outcomes(h).join(present, KEY, "left")
            .select(*KEY, F.col("Target").cast("int").alias("Target"),
                    F.col("FTR").isNotNull().alias("has_result"),
                    F.coalesce("in_features", F.lit(False)).alias("in_features")))


# ---------------------------------------------------------------- squads

def clean_roster_values(spark: SparkSession, root: str) -> DataFrame:
    return squads.clean_roster_values(Landed(spark, root).roster_rows)


def ingest_rosters(spark: SparkSession, root: str) -> DataFrame:
    return stored(spark, root, "squad_players", player_table(spark, root))


def flag_injuries(spark: SparkSession, root: str, as_of: dt.date | str = squads.DEFAULT_AS_OF) -> DataFrame:
    return squads.flag_injuries(Landed(spark, root).roster_rows, as_of)


def squad_value(spark: SparkSession, root: str) -> DataFrame:
    return squads.squad_value(player_table(spark, root))


def build_squad_health(spark: SparkSession, root: str,
                       as_of: dt.date | str = squads.DEFAULT_AS_OF) -> DataFrame:
    return stored(spark, root, "squad_health", squads.squad_health(player_table(spark, root), as_of))


def health_tier(spark: SparkSession, root: str) -> DataFrame:
    return squads.health_tier(squads.squad_health(player_table(spark, root)))


def roster_view(spark: SparkSession, root: str) -> DataFrame:
    return squads.roster_view(Landed(spark, root).roster_rows)


def list_teams(spark: SparkSession, root: str) -> DataFrame:
    return squads.list_teams(squads.squad_health(player_table(spark, root)))


def apply_roster_edits(spark: SparkSession, root: str) -> DataFrame:
    """Squad players after all edits; squad health and the count of ignored edits are stored beside them."""
    t = Landed(spark, root)
    players = squads.ingest_rosters(t.roster_rows)
    updated = stored(spark, root, "squad_players", squads.apply_edits(players, squads.latest_edits(t.roster_edits)))
    stored(spark, root, "squad_health", squads.squad_health(updated))
    ignored = squads.ignored_edits(players, t.roster_edits)
    stored(spark, root, "ignored_edits", ignored.agg(F.count_distinct("edit_id").alias("ignored")))
    return updated.select("source_file", "line_no", "team", "player", "injuries", "day_injured",
                          "missed_games", "expected_return", "edited")


def attach_club_context(spark: SparkSession, root: str) -> DataFrame:
    offense, values, health, median = feature_inputs(spark, root)
    out = features.attach_club_context(match_history(spark, root).select(*KEY), offense, values,
                                       health, median)
    return out.select(*KEY, F.col("Home_Expected_Offense").alias("home_expected_offense"),
                      F.col("Away_Expected_Offense").alias("away_expected_offense"),
                      F.col("Home_Squad_Value").alias("home_squad_value"),
                      F.col("Away_Squad_Value").alias("away_squad_value"),
                      F.col("Home_Missing_Impact_Pct").alias("home_missing_impact_pct"),
                      F.col("Away_Missing_Impact_Pct").alias("away_missing_impact_pct"))


# ---------------------------------------------------------------- feature table views

def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return feature_plan(spark, root)


def match_differentials(spark: SparkSession, root: str) -> DataFrame:
    return feature_plan(spark, root).select(*KEY, *features.DIFFS)


# ---------------------------------------------------------------- enrichment

def _kept_enrichment(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Match history with these columns as the stored match table has them, for matches that it holds."""
    h = stored_history(spark, root)
    store = match_store(spark, root)
    if not store.has(["matches"]):
        return h
    known = store.read("matches").select(*KEY, F.struct(*columns).alias("_known"))
    joined = h.join(known, KEY, "left")
    return joined.select(*[F.when(F.col("_known").isNotNull(), F.col(f"_known.{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in h.columns])


def enrich_pressing(spark: SparkSession, root: str) -> DataFrame:
    """Match pressing figures from the log; the stored match table takes them and keeps its referees."""
    h = _kept_enrichment(spark, root, ["Referee"])
    out = enrich.enrich_pressing(h, pressing_log(spark, root)).select(*h.columns)
    return stored(spark, root, "matches", out).select(*KEY, "Home_PPDA", "Away_PPDA")


def enrich_referees(spark: SparkSession, root: str) -> DataFrame:
    """Match referees from the log; the stored match table takes them and keeps its pressing figures."""
    h = _kept_enrichment(spark, root, ["Home_PPDA", "Away_PPDA"])
    out = enrich.enrich_referees(h, referee_days(spark, root)).select(*h.columns)
    return stored(spark, root, "matches", out).select(*KEY, "Referee")


def _both_enrichments(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    h = stored_history(spark, root)
    pressed = enrich.enrich_pressing(h, pressing_log(spark, root))
    reffed = enrich.enrich_referees(h, referee_days(spark, root))
    return pressed, reffed


def enrichment_coverage(spark: SparkSession, root: str) -> DataFrame:
    pressed, reffed = _both_enrichments(spark, root)
    return (enrich.coverage(pressed, "_pressing_hit", "pressing")
            .unionByName(enrich.coverage(reffed, "_referee_hit", "referee")))


def enrichment_misses(spark: SparkSession, root: str) -> DataFrame:
    pressed, reffed = _both_enrichments(spark, root)
    return (enrich.misses(pressed, "_pressing_hit", "pressing")
            .unionByName(enrich.misses(reffed, "_referee_hit", "referee")))


def referee_log_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return enrich.referee_log_conflicts(match_history(spark, root), referee_days(spark, root))


def enrich_pressing_log_referees(spark: SparkSession, root: str) -> DataFrame:
    out = enrich.enrich_pressing_log_referees(pressing_log(spark, root), referee_days(spark, root))
    return stored(spark, root, "pressing_log_with_referees", out)


def reconcile_team_names(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    log = flatten_pressing_payloads(t.pressing_payloads)
    return enrich.reconcile_team_names(match_history(spark, root), log, t.team_aliases)


# ---------------------------------------------------------------- the whole store

STORED_TABLES = ("matches", "scorers", "assists", "squad_players", "squad_health", "features")
EXPORTED = ("matches", "scorers", "assists", "squad_health", "features")
HOME_ADVANTAGE = """
    SELECT league, count(*) AS matches, count_if(FTR = 'H') AS home_wins, count_if(FTR = 'D') AS draws,
           count_if(FTR = 'A') AS away_wins, count_if(FTR = 'H') / count(*) AS home_win_share
    FROM matches WHERE season = :season AND FTR IS NOT NULL GROUP BY league"""


def refresh_match_store(spark: SparkSession, root: str, as_of: dt.date | str = squads.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild all stored tables from the landed files and let them count together.

    Each table is built from those stored before it, so edited injuries reach
    squad health and features.  If the run fails, the earlier tables stay.
    """
    t, store, written = Landed(spark, root), match_store(spark, root), {}

    def write(name: str, table: DataFrame) -> DataFrame:
        written[name] = store.write(name, table, export=name in EXPORTED)
        return spark.read.parquet(written[name]["path"])

    history = write("matches", match_history(spark, root))
    boards = materialize(board_table(spark, root))
    scorers, assists = (write(name, boards.filter(F.col("kind") == name)) for name in ("scorers", "assists"))
    players = write("squad_players", squads.apply_edits(squads.ingest_rosters(t.roster_rows), squads.latest_edits(t.roster_edits)))
    write("squad_health", squads.squad_health(players, as_of))
    offense = leaderboards.offense_index(scorers.unionByName(assists))
    write("features", features.build_feature_table(history, *features.club_dimensions(players, offense, as_of)))
    store.publish(written)
    counts = [store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name in STORED_TABLES]
    return functools.reduce(DataFrame.unionByName, counts)


def query_match_store(spark: SparkSession, root: str, statement: str = HOME_ADVANTAGE,
                      parameters: dict[str, object] | None = None) -> DataFrame:
    """Run one SQL statement over the stored tables, by default how much playing at home counted in a season.

    The tables are built first only where some are missing.
    """
    store = match_store(spark, root)
    if not store.has(STORED_TABLES):
        refresh_match_store(spark, root)
    return store.query(statement, parameters if parameters is not None else {"season": "25-26"})


# ---------------------------------------------------------------- training and scoring
# Fitted models, dictionaries, metrics and holdout predictions are written
# under the storage root (see pitchside.sources.storage); jobs that only
# read a model load it from there instead of refitting.


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Rank and split of every match; only the key is sorted."""
    return training.chronological_split(feature_columns(spark, root, KEY)).select(*KEY, "rank", "split")


def expanding_folds(spark: SparkSession, root: str) -> DataFrame:
    return training.expanding_folds(chronological_split(spark, root)).select(
        F.col("fold").cast("int").alias("fold"), "rank", "role")


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    return training.encode_categories(feature_columns(spark, root, [*KEY, "Referee"]))


def assemble_training_set(spark: SparkSession, root: str) -> DataFrame:
    ft = feature_table(spark, root)
    return training.assemble_training_set(ft, training.encode_categories(ft))


def _assembled_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Ranked, split and assembled feature rows and the code dictionary, both materialized."""
    ft = feature_table(spark, root)
    dictionary = materialize(training.encode_categories(ft))
    return materialize(training.chronological_split(training.assemble_training_set(ft, dictionary))), dictionary


def _fingerprint(data: DataFrame, params: training.BoostParams) -> str:
    """Name of what a model is fitted on: all rows, and the parameters."""
    inputs = F.transform("features", lambda x: F.round(x, 6))
    row = data.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*KEY, "split", "label", inputs).cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr((params, *row)).encode()).hexdigest()[:16]


def fit_outcome_model(spark: SparkSession, root: str, params: training.BoostParams | None = None) -> DataFrame:
    """Fit on the train split (default parameters) and score the holdout.

    Model and predictions are stored by parameters and training rows; they are
    used again only for the same ones.
    """
    params = params or training.BoostParams()
    data, _ = _assembled_split(spark, root)
    store = f"{dataset_store(spark, root)}/fit-{_fingerprint(data, params)}"
    if not table_exists(spark, f"{store}/predictions"):
        model = training.OutcomeModel.fit(data.filter(F.col("split") == "train"), params)
        model.save(f"{store}/model")
        scored = model.transform(data.filter(F.col("split") == "test"))
        write_table(scored.select(*KEY, "label", "prob_away", "prob_draw", "prob_home", "prediction"),
                    f"{store}/predictions")
    return spark.read.parquet(f"{store}/predictions")


def holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return training.accuracy(fit_outcome_model(spark, root))


def class_report(spark: SparkSession, root: str) -> DataFrame:
    return training.class_report(fit_outcome_model(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return training.confusion_matrix(fit_outcome_model(spark, root))


def market_favourite_report(spark: SparkSession, root: str) -> DataFrame:
    needed = feature_columns(spark, root, [*KEY, "Target", *features.MARKET])
    return training.market_favourite_report(training.chronological_split(needed))


def backtest_seasons(spark: SparkSession, root: str, params: training.BoostParams | None = None) -> DataFrame:
    """Every season but the first, predicted by a model of the seasons before it and by the betting market."""
    ft = feature_table(spark, root)
    coded = training.with_codes(ft, materialize(training.encode_categories(ft)))
    return training.backtest_seasons(coded, params or training.BoostParams())


def tune_outcome_model(spark: SparkSession, root: str, grid: list | None = None) -> DataFrame:
    """Scores of all grid points (default: the full grid); the best one is refitted and stored."""
    data, _ = _assembled_split(spark, root)
    table, _, model = training.tune(data, grid or training.FULL_GRID)
    model.save(f"{dataset_store(spark, root)}/tuned/model")
    return table


def train_outcome_model(spark: SparkSession, root: str, grid: list | None = None) -> DataFrame:
    """Split, tune (default: the full grid), refit the best point, evaluate, and store everything."""
    store = f"{dataset_store(spark, root)}/trained"
    data, dictionary = _assembled_split(spark, root)
    _, best, model = training.tune(data, grid or training.FULL_GRID)
    test = data.filter(F.col("split") == "test")
    scored = materialize(model.transform(test).select("label", "prediction"))
    n = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    majority = (test.groupBy("label").count().agg(F.max("count")).first()[0] or 0) / max(n.get("test", 0), 1)
    metrics = {"n_train": int(n.get("train", 0)), "n_test": int(n.get("test", 0)),
               "majority_share": float(majority), "accuracy": float(acc or 0.0), "trained": True}
    training.save_run(spark, store, model, dictionary, metrics, training.class_report(scored), best)
    return spark.read.parquet(f"{store}/metrics").select(
        F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"), "majority_share",
        "accuracy", "trained")


def model_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether a trained model is stored, with its stored holdout accuracy."""
    path = f"{dataset_store(spark, root)}/trained/metrics"
    if table_exists(spark, path):
        return spark.read.parquet(path).select("trained", "accuracy")
    return spark.createDataFrame([(False, 0.0)], "trained boolean, accuracy double")


def latest_team_state(spark: SparkSession, root: str) -> DataFrame:
    return scoring.latest_team_state_view(feature_plan(spark, root))


def referee_current_stats(spark: SparkSession, root: str) -> DataFrame:
    return scoring.referee_current_stats(feature_plan(spark, root))


def validate_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Every request with its first failing check; rejected ones are stored in a table of their own."""
    t = Landed(spark, root)
    checked = materialize(scoring.validate_fixtures(t.fixture_requests, t.team_aliases, feature_clubs(spark, root)))
    stored(spark, root, "rejected_fixtures", checked.filter(F.col("error").isNotNull()))
    return checked


def latest_referee_state(spark: SparkSession, root: str) -> DataFrame:
    return scoring.latest_referee_state(Landed(spark, root).fixture_requests,
                                        feature_columns(spark, root, [*KEY, "Referee", *features.REFEREE]))


def head_to_head_rates(spark: SparkSession, root: str) -> DataFrame:
    t, h = Landed(spark, root), matches.numbered(match_history(spark, root))
    checked = scoring.validate_fixtures(t.fixture_requests, t.team_aliases, feature_clubs(spark, root, h))
    valid = checked.filter(F.col("error").isNull())
    return pairs.head_to_head_rates(valid, h).select(
        "request_id", "meetings", "h2h_home_win_rate")


def trained_store(spark: SparkSession, root: str) -> str:
    """Where the trained model lies; an error where there is none."""
    store = f"{dataset_store(spark, root)}/trained"
    if not table_exists(spark, f"{store}/metrics"):
        raise RuntimeError(f"no trained outcome model in {store}; run train_outcome_model first")
    return store


def _fixture_inputs(spark: SparkSession, root: str, store: str, requests: DataFrame,
                    h: DataFrame, ft: DataFrame, health: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated requests, and the model's inputs for those accepted."""
    validated = materialize(scoring.validate_fixtures(requests, Landed(spark, root).team_aliases, scoring.latest_team_state(ft)))
    dictionary = spark.read.parquet(f"{store}/dictionary")
    return validated, scoring.fixture_features(validated.filter(F.col("error").isNull()), ft, h, health, dictionary)


def score_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Score every fixture request with the model that :func:`train_outcome_model` stored."""
    store = trained_store(spark, root)
    h = stored_history(spark, root)
    ft = feature_table(spark, root, history=h)
    health = squads.squad_health(player_table(spark, root))
    validated, inputs = _fixture_inputs(spark, root, store, Landed(spark, root).fixture_requests, h, ft, health)
    scored = training.OutcomeModel.load(f"{store}/model").transform(inputs.select("request_id", "features"))
    return stored(spark, root, "predictions",
                  scoring.score_table(validated, scored, scoring.latest_team_state(ft), health))


def fixture_features(spark: SparkSession, root: str) -> DataFrame:
    """The 79 model inputs of every valid fixture request, coded by the stored dictionary."""
    h = stored_history(spark, root)
    ft = feature_table(spark, root, history=h)
    health = squads.squad_health(player_table(spark, root))
    _, inputs = _fixture_inputs(spark, root, trained_store(spark, root), Landed(spark, root).fixture_requests, h, ft, health)
    return inputs.select("request_id", *training.MODEL_INPUTS)


def rank_model_features(spark: SparkSession, root: str) -> DataFrame:
    """The stored model's inputs by how much it relies on them."""
    return training.input_importance(spark, trained_store(spark, root))


# ---------------------------------------------------------------- league tables

def season_standings(spark: SparkSession, root: str) -> DataFrame:
    return standings.season_standings(match_history(spark, root))


def _open_matches(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Matches of the latest seasons, and outcome chances of those without a result from the stored model."""
    store = trained_store(spark, root)
    h = stored_history(spark, root)
    latest = materialize(standings.latest_seasons(h))
    left = latest.filter(F.col("FTHG").isNull() | F.col("FTAG").isNull())
    left = materialize(left.withColumn("request_id", F.monotonically_increasing_id()))
    requests = left.select(
        "request_id", F.col("HomeTeam").alias("home_team"), F.col("AwayTeam").alias("away_team"),
        *[F.lit(None).cast("int").alias(f"{side}_rest_days") for side in ("home", "away")],
        *[F.col(c).alias(c.lower()) for c in matches.ODDS], F.col("Referee").alias("referee"))
    ft = feature_table(spark, root, history=h)
    health = squads.squad_health(player_table(spark, root))
    _, inputs = _fixture_inputs(spark, root, store, requests, h, ft, health)
    scored = training.OutcomeModel.load(f"{store}/model").transform(inputs.select("request_id", "features"))
    chances = scored.select("request_id", F.col("prob_home").alias("home"), F.col("prob_draw").alias("draw"), F.col("prob_away").alias("away"))
    return latest, materialize(left.select("request_id", "league", "season", "HomeTeam", "AwayTeam").join(chances, "request_id", "left"))


def project_final_standings(spark: SparkSession, root: str) -> DataFrame:
    """Each league's final table, as the stored model expects it."""
    return standings.projected_standings(*_open_matches(spark, root))


def final_position_odds(spark: SparkSession, root: str) -> DataFrame:
    """Every club's chance of each final place, by the stored model."""
    latest, chances = _open_matches(spark, root)
    return standings.final_position_odds(standings.projected_standings(latest, chances), chances)
