"""Team-level views of the match history: one row per club per match.

Windows here are partitioned by club.  A club plays at most a few matches
per calendar day, so a club's history is bounded by the calendar, not by the
data volume: these partitions cannot become hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.ema import with_chunked_emas
from pitchside.operators.dealing import deal

TEAM_KEY = ["league", "Date", "team", "opponent", "is_home"]
FORM_SPAN = 5
RELIABILITY_SPAN = 10
REST_CAP = 14
DEFAULT_PPDA = 10.0

# output name -> team-row column feeding the span-5 form EMAs
FORM_SERIES = {
    "ema_points": "points", "ema_gs": "gf", "ema_gc": "ga", "ema_goal_diff": "goal_diff",
    "ema_shots": "shots", "ema_sot": "sot", "ema_corners": "corners",
    "ema_shots_conceded": "shots_against", "ema_sot_conceded": "sot_against",
    "ema_corners_conceded": "corners_against", "ema_xg_created": "xg",
    "ema_field_tilt": "tilt", "ema_ppda": "ppda",
}
RELIABILITY_SERIES = {"clean_sheet_rate": "clean_sheet", "fts_rate": "failed_to_score"}


def _side(is_home: bool, carry: list[str]) -> Column:
    p, o = ("H", "A") if is_home else ("A", "H")
    team, opp = ("HomeTeam", "AwayTeam") if is_home else ("AwayTeam", "HomeTeam")
    return F.struct(
        F.lit(is_home).alias("is_home"), F.col(team).alias("team"), F.col(opp).alias("opponent"),
        F.col(f"FT{p}G").alias("gf"), F.col(f"FT{o}G").alias("ga"),
        F.col(f"{p}S").alias("shots"), F.col(f"{p}ST").alias("sot"), F.col(f"{p}C").alias("corners"),
        F.col(f"{o}S").alias("shots_against"), F.col(f"{o}ST").alias("sot_against"),
        F.col(f"{o}C").alias("corners_against"),
        F.col("Home_PPDA" if is_home else "Away_PPDA").alias("ppda"),
        *[F.col(c) if c == "match_id" else F.when(F.lit(is_home), F.col(c)).alias(c) for c in carry])


def team_match_rows(matches: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Two rows per match, home and away, with own and conceded statistics.

    Points and goal difference are decided before filling (a null goal gives
    0 points and 0 difference); then null goals, shots, shots on target and
    corners become 0 and null PPDA 10.0; clean sheet and failed-to-score use
    the filled goals, so an unplayed match counts as both.  One scan and one
    generator, no union.  ``carry`` names match columns that the home row
    keeps; ``match_id`` stays on both rows.
    """
    carry = carry or []
    rows = matches.select("league", "Date", F.inline(F.array(_side(True, carry), _side(False, carry))))
    gf, ga = F.col("gf"), F.col("ga")
    rows = rows.withColumns({
        "points": F.when(gf.isNull() | ga.isNull(), 0).when(gf > ga, 3).when(gf == ga, 1).otherwise(0),
        "goal_diff": F.coalesce(gf - ga, F.lit(0)),
    })
    fill = {c: F.coalesce(F.col(c), F.lit(0)) for c in
            ["gf", "ga", "shots", "sot", "corners", "shots_against", "sot_against", "corners_against"]}
    fill["ppda"] = F.coalesce(F.col("ppda").cast("double"), F.lit(DEFAULT_PPDA))
    rows = rows.withColumns(fill)
    rows = rows.withColumns({"clean_sheet": F.col("ga") == 0, "failed_to_score": F.col("gf") == 0})
    cols = ["league", "Date", "team", "opponent", "is_home", "gf", "ga", "shots", "sot", "corners",
            "shots_against", "sot_against", "corners_against", "ppda", "points", "goal_diff",
            "clean_sheet", "failed_to_score"]
    return rows.select(*cols, *carry)


def xg_expr() -> Column:
    """Expected-goals proxy from filled shots, shots on target and corners."""
    return (F.lit(0.3) * F.col("sot") + F.lit(0.07) * (F.col("shots") - F.col("sot"))
            + F.lit(0.05) * F.col("corners"))


def tilt_expr() -> Column:
    """Own shots plus corners over both sides' shots plus corners (0.5 if none)."""
    own = F.col("shots") + F.col("corners")
    total = own + F.col("shots_against") + F.col("corners_against")
    return F.when(total > 0, own / total).otherwise(F.lit(0.5))


def with_xg_tilt(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"xg": xg_expr(), "tilt": tilt_expr()})


def team_order() -> Window:
    return Window.partitionBy("team").orderBy("Date", "opponent", "is_home", "league")


def with_team_form(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Add the 13 span-5 form EMAs and the 2 span-10 reliability EMAs.

    A club's rows are numbered once in match order; all 15 series then run
    as running sums over one chunked layout (see
    :func:`pitchside.functions.ema.with_chunked_emas`), so the work per row
    is constant and no partition grows with a club's history.  Rows are dealt
    by club before anything is derived from their counts; ``size`` is the number
    of rows, if known.
    """
    rows = with_xg_tilt(deal(rows, ["team"], size))
    seq = rows.withColumn("_pos", F.row_number().over(team_order()) - 1)
    series = ([(k, F.col(v), FORM_SPAN) for k, v in FORM_SERIES.items()]
              + [(k, F.col(v).cast("int"), RELIABILITY_SPAN) for k, v in RELIABILITY_SERIES.items()])
    return with_chunked_emas(seq, ["team"], "_pos", series).drop("_pos")


def rest_days_expr() -> Column:
    """Days since the club's previous distinct match date, capped; cap when first."""
    day = F.unix_date(F.col("Date"))
    prev = F.max(day).over(Window.partitionBy("team").orderBy(day)
                           .rangeBetween(Window.unboundedPreceding, -1))
    return F.coalesce(F.least(day - prev, F.lit(REST_CAP)), F.lit(REST_CAP)).cast("int")


def rest_days(matches: DataFrame) -> DataFrame:
    """One row per distinct (club, date) with capped days of rest."""
    pairs = (matches.select(F.explode(F.array("HomeTeam", "AwayTeam")).alias("team"), "Date")
             .distinct())
    return pairs.select("team", "Date", rest_days_expr().alias("days_rest"))


def team_form_table(matches: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Team rows of stored matches with xG, tilt, all 15 lagged EMAs and rest days."""
    rows = with_team_form(team_match_rows(matches, carry), 2 * matches.count())
    return rows.withColumn("days_rest", rest_days_expr())


SIDE_FEATURES = list(FORM_SERIES) + list(RELIABILITY_SERIES) + ["days_rest"]


def fold_sides(team_rows: DataFrame, features: list[str], carry: list[str] | None = None,
               size: int | None = None) -> DataFrame:
    """Fold home and away team rows back to one row per match.

    Each feature becomes ``home_<f>`` and ``away_<f>``.  Both rows meet by
    ``match_id``; only the home row brings the match's key and ``carry``.
    ``size`` is the number of team rows, if known.
    """
    home = F.col("is_home")
    once = {"league": "league", "Date": "Date", "HomeTeam": "team", "AwayTeam": "opponent"} | {c: c for c in carry or []}
    rows = team_rows.select("match_id", "is_home", *[F.when(home, F.col(c)).alias(f"_{name}") for name, c in once.items()], *features)
    sides = [F.max(F.when(home if side == "home" else ~home, F.col(f))).alias(f"{side}_{f}") for f in features for side in ("home", "away")]
    return (deal(rows, ["match_id"], size).groupBy("match_id")
            .agg(*[F.max(f"_{name}").alias(name) for name in once], *sides))
