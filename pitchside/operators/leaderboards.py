"""Scorer and assist leaderboards with drifting headers, and the offense index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.names import alias_map, canonicalize
from pitchside.functions.paths import league_of, season_from_path

BOARD_COLUMNS = ["kind", "season", "league", "player", "team", "count", "matches_played",
                 "coefficient", "expected", "source_file", "line_no"]


def _board(rows: DataFrame, kind: str) -> DataFrame:
    if kind == "scorers":
        count = F.coalesce(F.col("goals"), F.col("goals_scored_gs"))
        coef = F.coalesce(F.col("coefficient"), F.col("average_og"))
        expected = F.coalesce(F.col("xg"), F.col("expected_goals_xg"))
    else:
        count = F.coalesce(F.col("assists"), F.col("assists_ass"))
        coef = F.coalesce(F.col("coefficient"), F.col("average_apm"))
        expected = F.coalesce(F.col("xa").cast("double"), F.col("expected_assists_xa"))
    return rows.select(
        F.lit(kind).alias("kind"), season_from_path("source_file").alias("season"),
        league_of("source_file").alias("league"),
        F.coalesce(F.col("player"), F.col("player_name")).alias("player"), "team",
        count.cast("int").alias("count"),
        F.coalesce(F.col("matches_played"), F.col("games_played_gp")).cast("int").alias("matches_played"),
        coef.cast("double").alias("coefficient"), expected.cast("double").alias("expected"),
        "source_file", "line_no")


def ingest_leaderboards(scorers: DataFrame, assists: DataFrame, aliases: DataFrame) -> DataFrame:
    """Both boards stacked, one clean row per line, clubs mapped via 'boards' aliases."""
    both = _board(scorers, "scorers").unionByName(_board(assists, "assists"))
    return canonicalize(both, "team", alias_map(aliases, "boards")).select(*BOARD_COLUMNS)


def offense_index(boards: DataFrame) -> DataFrame:
    """Per (season, club): summed xG plus summed xA, full outer joined, misses 0."""
    def side(kind: str, name: str) -> DataFrame:
        return (boards.filter(F.col("kind") == kind).groupBy("season", "team")
                .agg(F.coalesce(F.sum("expected"), F.lit(0.0)).alias(name)))
    out = side("scorers", "xg").join(side("assists", "xa"), ["season", "team"], "full")
    return out.select("season", "team", F.coalesce("xg", F.lit(0.0)).alias("xg"),
                      F.coalesce("xa", F.lit(0.0)).alias("xa")) \
        .withColumn("offense_index", F.col("xg") + F.col("xa"))


def leaderboard_unmatched_teams(boards: DataFrame, matches: DataFrame) -> DataFrame:
    """Board club texts that name no club of the match table in that league."""
    clubs = (matches.select("league", F.explode(F.array("HomeTeam", "AwayTeam")).alias("team"))
             .distinct())
    miss = boards.join(clubs, ["league", "team"], "left_anti")
    return miss.groupBy("kind", "season", "league", "team").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce("expected", F.lit(0.0))).alias("expected"))
