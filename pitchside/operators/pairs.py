"""Records between two clubs, running and all-time.

The pair key (least, greatest) of two clubs is bounded by the fixture
calendar (a pair meets a few times per season), so pair windows are safe
partitions even at very large scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _low() -> Column:
    return F.least("HomeTeam", "AwayTeam")


def _high() -> Column:
    return F.greatest("HomeTeam", "AwayTeam")


def _win_of(club: Column) -> Column:
    """1 when ``club`` won this match from either side, else 0 (null result: 0)."""
    home_win = F.col("FTHG") > F.col("FTAG")
    away_win = F.col("FTAG") > F.col("FTHG")
    won = F.when(F.col("HomeTeam") == club, home_win).when(F.col("AwayTeam") == club, away_win)
    return F.coalesce(won, F.lit(False)).cast("int")


def _result_win_of(club: Column) -> Column:
    """1 when the result letter gives ``club`` the match, else 0."""
    won = F.when(F.col("HomeTeam") == club, F.col("FTR") == "H").when(F.col("AwayTeam") == club, F.col("FTR") == "A")
    return F.coalesce(won, F.lit(False)).cast("int")


def running_h2h_expr() -> Column:
    """Home club's win share over earlier meetings of the pair; 0.5 for the first."""
    w = (Window.partitionBy(_low(), _high()).orderBy("Date", "HomeTeam", "league")
         .rowsBetween(Window.unboundedPreceding, -1))
    n = F.count(F.lit(1)).over(w)
    wins_low = F.sum(_win_of(_low())).over(w)
    wins_high = F.sum(_win_of(_high())).over(w)
    wins_home = F.when(F.col("HomeTeam") == _low(), wins_low).otherwise(wins_high)
    return F.when(n == 0, F.lit(0.5)).otherwise(wins_home / n)


def club_h2h_expr() -> Column:
    """The same share for a club's own match rows, where the club's wins over its opponent add up.

    A match of a club against itself has two rows here and counts once.
    """
    home_team = F.when(F.col("is_home"), F.col("team")).otherwise(F.col("opponent"))
    w = (Window.partitionBy("team", "opponent").orderBy("Date", home_team, "league")
         .rowsBetween(Window.unboundedPreceding, -1))
    counts = F.col("is_home") | (F.col("team") != F.col("opponent"))
    n = F.coalesce(F.sum(counts.cast("int")).over(w), F.lit(0))
    wins = F.sum((counts & (F.col("points") == 3)).cast("int")).over(w)
    return F.when(n == 0, F.lit(0.5)).otherwise(wins / n)


def running_head_to_head(matches: DataFrame) -> DataFrame:
    return matches.select("league", "Date", "HomeTeam", "AwayTeam",
                          running_h2h_expr().alias("h2h_home_win_rate"))


def pair_records(matches: DataFrame) -> DataFrame:
    """All-time record of every ordered (club, opponent) pair that met."""
    sides = matches.select(F.inline(F.array(
        F.struct(F.col("HomeTeam").alias("team"), F.col("AwayTeam").alias("opponent"),
                 F.col("FTHG").alias("gf"), F.col("FTAG").alias("ga")),
        F.struct(F.col("AwayTeam").alias("team"), F.col("HomeTeam").alias("opponent"),
                 F.col("FTAG").alias("gf"), F.col("FTHG").alias("ga")))))
    out = sides.groupBy("team", "opponent").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"))
    return out.withColumn("win_rate", F.col("wins") / F.col("meetings"))


def pair_totals(matches: DataFrame) -> DataFrame:
    """Per unordered pair: meetings, and wins of each of the two clubs by the result letter."""
    return (matches.groupBy(_low().alias("_low"), _high().alias("_high"))
            .agg(F.count(F.lit(1)).alias("_meetings"),
                 F.sum(_result_win_of(_low())).alias("_wins_low"),
                 F.sum(_result_win_of(_high())).alias("_wins_high")))


def head_to_head_rates(fixtures: DataFrame, matches: DataFrame,
                       home: str = "home_team", away: str = "away_team") -> DataFrame:
    """Requested home club's win share over all past meetings with the away club."""
    totals = pair_totals(matches)
    f = fixtures.withColumn("_low", F.least(home, away)).withColumn("_high", F.greatest(home, away))
    j = f.join(totals, ["_low", "_high"], "left")
    wins = F.when(F.col(home) == F.col("_low"), F.col("_wins_low")).otherwise(F.col("_wins_high"))
    meetings = F.coalesce(F.col("_meetings"), F.lit(0)).cast("bigint")
    return (j.withColumn("meetings", meetings)
            .withColumn("h2h_home_win_rate",
                        F.when(F.col("meetings") == 0, F.lit(0.5)).otherwise(wins / F.col("meetings")))
            .drop("_low", "_high", "_meetings", "_wins_low", "_wins_high"))
