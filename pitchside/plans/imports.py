"""Import folders of CSV files into the landed-line tables that all other jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.paths import league_of, source_kind
from pitchside.operators.squads import with_club
from pitchside.plans.jobs import match_store, stored
from pitchside.sources.csv_folders import list_files, read_lines, renamed, typed_columns
from pitchside.sources.storage import materialize

MATCH_LINES = (
    "Date string, HomeTeam string, AwayTeam string, FTHG int, FTAG int, FTR string, result string, HTHG int, HTAG int, HTR string, "
    "Referee string, HS int, AS int, HST int, AST int, HF int, AF int, HC int, AC int, HY int, AY int, HR int, AR int, "
    "B365H double, B365D double, B365A double, Home_PPDA double, Away_PPDA double")
MATCH_NAMES = {"date": "Date", "home_team": "HomeTeam", "away_team": "AwayTeam"}
NEEDED = ("Date", "HomeTeam")

BOARD_LINES = (
    "player string, player_name string, team string, goals int, goals_scored_gs int, assists int, assists_ass int, matches_played int, "
    "games_played_gp int, coefficient double, average_og double, average_apm double, xg double, expected_goals_xg double, "
    "xa double, expected_assists_xa double")

SQUAD_LINES = (
    "Player string, Appearances string, Goals_Scored int, Injuries string, Day_Injured string, Missed_Games int, Expected_Return string, "
    "Market_Value string, Gls string, Ast int, G_A int, G_PK int, PK int, PKatt int, CrdY int, CrdR int")
SQUAD_NAMES = {"G+A": "G_A", "G-PK": "G_PK"}


def import_match_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Match lines of a folder of season files and batches, stored as ``match_files``.

    Leaderboard files in the folder are stored as ``board_files``.  Files
    without a date or a home club give no match lines; ``skipped_files`` lists
    them with their kind and what they lack.
    """
    lines = read_lines(spark, folder)
    lines = materialize(lines.withColumn("header", renamed(F.col("header"), MATCH_NAMES)))
    lacking = F.array_except(F.array(*map(F.lit, NEEDED)), "header")
    boards = lines.filter(source_kind("source_file").isin("scorers", "assists"))
    skipped = (lines.filter(F.size(lacking) > 0).groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), F.first(lacking).alias("lacking"))
               .select("source_file", source_kind("source_file").alias("kind"), "lines", F.array_join("lacking", ", ").alias("lacking")))
    store = match_store(spark, folder)
    store.publish({
        "match_files": store.write("match_files", typed_columns(lines.filter(F.size(lacking) == 0), MATCH_LINES)),
        "board_files": store.write("board_files", typed_columns(boards, BOARD_LINES)),
        "skipped_files": store.write("skipped_files", skipped)})
    return store.read("match_files")


def import_squad_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Squad lines of a tree of club folders, each with its ``player_data.csv``, stored as ``squad_files``.

    The club is the folder's name in composed Unicode, the league the folder above it.
    """
    lines = read_lines(spark, folder, "player_data.csv")
    header = F.transform(renamed(F.col("header"), SQUAD_NAMES), lambda name: F.replace(name, F.lit(" "), F.lit("_")))
    lines = with_club(lines.withColumn("header", header))
    lines = lines.select("source_file", "line_no", league_of().alias("league"), F.col("_club").alias("team"), "header", "fields")
    return stored(spark, folder, "squad_files", typed_columns(lines, SQUAD_LINES))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV file of a folder with its kind, league and size, found without reading any."""
    return list_files(spark, folder).select("source_file", source_kind("source_file").alias("kind"), league_of().alias("league"), "length")
