"""Matches that a league's season lacks, and landed lines that may hold them.

Every club hosts every other once a season.  A match is missing where no row
of the history has exactly these clubs; it may still have landed under a
spelling that no alias lists, or with a date that can't be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.dates import season_of_date
from pitchside.functions.names import nfc
from pitchside.functions.paths import season_from_path

FIXTURE = ["league", "season", "HomeTeam", "AwayTeam"]


def _plain(name: str) -> Column:
    """A club name without regard to case and Unicode form."""
    return F.lower(nfc(F.col(name)))


def _first_line() -> Column:
    return F.min(F.struct("source_file", "line_no"))


def audit_season_completeness(history: DataFrame, lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per match that a league's season lacks.

    ``history`` is the merged match table, ``lines`` are conformed lines with
    those that have no date.  Clubs are the names in the history that the
    aliases know as canonical.  History is reduced to one row per season and
    pair of names first, so the rest works on tables that the fixture calendar
    bounds.  Repeated lines change nothing; an empty history gives no rows.
    """
    played = (history.withColumn("season", season_of_date("Date"))
              .groupBy(*FIXTURE).agg(_first_line().alias("line")))
    known = aliases.filter(F.col("source") == "matches").select("league", F.col("canonical").alias("team")).distinct()
    clubs = (played.select("league", "season", F.explode(F.array("HomeTeam", "AwayTeam")).alias("team")).distinct()
             .join(known, ["league", "team"], "left_semi"))
    calendar = (clubs.withColumnRenamed("team", "HomeTeam").join(clubs.withColumnRenamed("team", "AwayTeam"), ["league", "season"])
                .filter(F.col("HomeTeam") != F.col("AwayTeam")))
    missing = calendar.join(played, FIXTURE, "left_anti")

    plain_names = {"_home": _plain("HomeTeam"), "_away": _plain("AwayTeam")}
    respelt = (played.withColumns(plain_names).groupBy("league", "season", "_home", "_away")
               .agg(F.min("line").alias("respelt")))
    undated = (lines.filter(F.col("Date").isNull()).withColumn("season", season_from_path("source_file"))
               .groupBy(*FIXTURE).agg(_first_line().alias("undated")))
    found = (missing.withColumns(plain_names).join(respelt, ["league", "season", "_home", "_away"], "left")
             .join(undated, FIXTURE, "left").withColumn("line", F.coalesce("respelt", "undated")))
    status = F.when(F.col("respelt").isNotNull(), "other spelling").when(F.col("undated").isNotNull(), "bad date").otherwise("missing")
    return found.select("league", "season", F.col("HomeTeam").alias("home_team"), F.col("AwayTeam").alias("away_team"),
                        status.alias("status"), "line.source_file", F.col("line.line_no").cast("int").alias("line_no"))
