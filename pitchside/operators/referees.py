"""Referee tendencies before every match.

A referee's history is not bounded by the calendar: the placeholder
'Unknown' can cover a large share of all matches.  Windows partitioned by
referee would send that whole history to one task, so positions come from a
distributed ranking of all matches and the exponential averages run as running sums over fixed-size chunks of each referee's
sequence, each chunk carrying the last K rows of the previous one as
context (see :func:`pitchside.functions.ema.with_chunked_emas`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.ema import with_chunked_emas
from pitchside.operators.matches import numbered
from pitchside.operators.ranking import global_rank

REFEREE_SPAN = 20
KEY = ["league", "Date", "HomeTeam", "AwayTeam"]


def cards_expr() -> Column:
    return sum((F.coalesce(F.col(c), F.lit(0)) for c in ["HY", "AY", "HR", "AR"]), F.lit(0))


def fouls_expr() -> Column:
    return F.coalesce(F.col("HF"), F.lit(0)) + F.coalesce(F.col("AF"), F.lit(0))


def home_win_expr() -> Column:
    return F.coalesce(F.col("FTR") == "H", F.lit(False)).cast("int")


def global_means(matches: DataFrame) -> DataFrame:
    """One row: table means of cards, fouls and the home-win flag (null referees included)."""
    return matches.agg(F.avg(cards_expr()).alias("mean_cards"),
                       F.avg(fouls_expr()).alias("mean_fouls"),
                       F.avg(home_win_expr()).alias("home_win_share"))


def referee_positions(matches: DataFrame) -> DataFrame:
    """Refereed matches with their 0-based position in the referee's history.

    Order within a referee is (Date, HomeTeam, AwayTeam, league).  Matches are
    told apart by ``match_id``.  Also gives the number of earlier home wins.  Both are read from one ranking of
    all matches, less what each referee's first match has.
    """
    r = (matches.filter(F.col("Referee").isNotNull())
         .select(*KEY, "match_id", "Referee", cards_expr().alias("cards"), fouls_expr().alias("fouls"),
                 home_win_expr().alias("home_win")))
    order = [F.col(c) for c in ["Referee", "Date", "HomeTeam", "AwayTeam", "league"]]
    ranked = global_rank(r, order, running="home_win", keep=["match_id", "Referee", "cards", "fouls", "home_win"])
    firsts = ranked.groupBy("Referee").agg(F.min("_rank").alias("_first"),
                                           F.min("home_win_before").alias("_wins"),
                                           F.count(F.lit(1)).alias("refereed"))
    return (ranked.join(firsts, "Referee")
            .withColumn("pos", F.col("_rank") - F.col("_first"))
            .withColumn("earlier_home_wins", F.col("home_win_before") - F.col("_wins"))
            .drop("_rank", "_first", "_wins", "home_win_before"))


def referee_figures(matches: DataFrame) -> DataFrame:
    """Per refereed match (``match_id``): card and foul EMAs (span 20) and earlier home-win share.

    Null where the referee has no earlier match; null referees form no group
    and are absent.  Apply :func:`with_fallbacks` after joining.
    """
    seq = referee_positions(matches)
    emas = with_chunked_emas(seq, ["Referee"], "pos", [("ema_cards", F.col("cards"), REFEREE_SPAN),
                                                       ("ema_fouls", F.col("fouls"), REFEREE_SPAN)],
                             length="refereed")
    emas = emas.withColumn("hw_rate", F.when(F.col("pos") > 0,
                                             F.col("earlier_home_wins") / F.col("pos")))
    return emas.select("match_id", "ema_cards", "ema_fouls", "hw_rate")


def mean_values(matches: DataFrame) -> dict[str, float | None]:
    """The three table-wide means as numbers (one small action)."""
    row = global_means(matches).first()
    return {k: row[k] for k in ("mean_cards", "mean_fouls", "home_win_share")}


def with_fallbacks(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Final referee columns: figures where present, table means otherwise."""
    def fallback(col: str, mean_key: str) -> Column:
        return F.coalesce(F.col(col), F.lit(means[mean_key]).cast("double"))
    return (df.withColumn("ref_avg_cards", fallback("ema_cards", "mean_cards"))
            .withColumn("ref_avg_fouls", fallback("ema_fouls", "mean_fouls"))
            .withColumn("ref_home_win_rate", fallback("hw_rate", "home_win_share"))
            .drop("ema_cards", "ema_fouls", "hw_rate"))


def referee_tendencies(matches: DataFrame) -> DataFrame:
    """Per match: referee card and foul EMAs and earlier home-win share.

    Null referees form no group; they and each referee's first match take
    the table-wide means (null referees included in the means).
    """
    matches = numbered(matches)
    out = matches.select("match_id", *KEY).join(referee_figures(matches), "match_id", "left").drop("match_id")
    return with_fallbacks(out, mean_values(matches))
