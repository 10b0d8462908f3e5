"""Squad files: typed player rows, injuries, squad value and squad health.

Input is one row per line of a club's ``player_data.csv`` (``roster_rows``);
the club is the folder name, normalised to NFC so NFC and NFD folders of
one club meet.  Health is an aggregate per club with an explicit as-of date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.dates import parse_day_first
from pitchside.functions.names import nfc
from pitchside.functions.paths import path_segment
from pitchside.functions.values import euro_value, int_or_zero, share_pct

DEFAULT_AS_OF = dt.date(2026, 6, 15)
KEY_PLAYER_APPS = 15
NOT_USED = "Not used during this season"
HEALTH_MEASURES = ["Missing_Key_Players", "Missing_Impact_Pct", "Missing_Goals_Pct",
                   "Missing_Assists_Pct", "Missing_NP_Goals_Pct", "Missing_Yellows_Pct",
                   "Missing_Reds_Pct"]


def club_of(path: str = "source_file") -> Column:
    """Club folder (third path segment) in NFC form."""
    return nfc(path_segment(path, 2))


def with_club(rows: DataFrame) -> DataFrame:
    """Add ``_club``: the NFC club folder of each line's ``source_file``.

    The normaliser runs once per distinct squad file (one per club), not
    once per line; the per-file table is bounded by the number of clubs.
    """
    files = rows.select("source_file").distinct().withColumn("_club", club_of())
    return rows.join(files, "source_file", "left")


def clean_roster_values(rows: DataFrame) -> DataFrame:
    """Typed appearances, goal, assist and card counts, injuries and euro value."""
    return with_club(rows).select(
        "source_file", "line_no", F.col("_club").alias("team"), F.col("Player").alias("player"),
        int_or_zero("Appearances").alias("appearances"),
        int_or_zero("Goals_Scored").alias("goals"), int_or_zero("Ast").alias("assists"),
        int_or_zero("G_PK").alias("np_goals"), int_or_zero("CrdY").alias("yellows"),
        int_or_zero("CrdR").alias("reds"), int_or_zero("Injuries").alias("injuries"),
        euro_value("Market_Value").alias("value"))


def ingest_rosters(rows: DataFrame) -> DataFrame:
    """One typed player row per squad line, with the raw injury fields kept as text."""
    cols = ["team", "player", "appearances", "goals", "assists", "np_goals", "yellows", "reds",
            "injuries", "missed_games", "day_injured", "expected_return", "value",
            "source_file", "line_no"]
    return _with_raw(rows).select(*cols)


def _with_raw(rows: DataFrame) -> DataFrame:
    """Typed columns and raw injury fields in one projection (no self-join)."""
    return with_club(rows).select(
        "source_file", "line_no", F.col("_club").alias("team"), F.col("Player").alias("player"),
        int_or_zero("Appearances").alias("appearances"),
        int_or_zero("Goals_Scored").alias("goals"), int_or_zero("Ast").alias("assists"),
        int_or_zero("G_PK").alias("np_goals"), int_or_zero("CrdY").alias("yellows"),
        int_or_zero("CrdR").alias("reds"), int_or_zero("Injuries").alias("injuries"),
        F.col("Missed_Games").cast("int").alias("missed_games"),
        F.col("Day_Injured").alias("day_injured"), F.col("Expected_Return").alias("expected_return"),
        euro_value("Market_Value").alias("value"))


def injured_expr(injuries: Column, expected_return: Column, as_of: dt.date | str) -> Column:
    """Whether a player is unavailable on ``as_of``.

    Injured when the injury count is a non-zero integer and the expected
    return is present (not blank, not 'N/A') and is 'unknown' in any case,
    not a dd/MM/yyyy date, or a date after ``as_of``.  A player due back on
    ``as_of`` is fit.
    """
    ret = F.trim(expected_return)
    present = expected_return.isNotNull() & (ret != "") & (ret != "N/A")
    parsed = parse_day_first(expected_return)
    away = (F.lower(ret) == "unknown") | parsed.isNull() | (parsed > F.lit(as_of).cast("date"))
    return F.coalesce((injuries != 0) & present & away, F.lit(False))


def flag_injuries(rows: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return rows.select("source_file", "line_no",
                       injured_expr(int_or_zero("Injuries"), F.col("Expected_Return"), as_of)
                       .alias("injured"))


def squad_value(players: DataFrame) -> DataFrame:
    """Total market value per club (repeated players counted each time)."""
    return players.groupBy("team").agg(F.sum("value").alias("total_value"))


def squad_health(players: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                 key_apps: int = KEY_PLAYER_APPS) -> DataFrame:
    """Per club: appearances, injured counts and shares missing through injury.

    ``players`` has the typed columns of :func:`ingest_rosters`.  One
    aggregation with conditional sums; shares are 100 * part / total,
    rounded half-even to 2 places, 0 when the total is 0.
    """
    inj = injured_expr(F.col("injuries"), F.col("expected_return"), as_of)
    key = F.col("appearances") >= key_apps
    p = players.withColumn("_inj", inj).withColumn("_key", key)

    def when_inj(c: str, cond: Column = F.col("_inj")) -> Column:
        return F.sum(F.when(cond, F.col(c)).otherwise(0))

    agg = p.groupBy(F.col("team").alias("Team")).agg(
        F.sum("appearances").cast("bigint").alias("Total_Apps"),
        F.count_if(F.col("_inj") & F.col("_key")).alias("Missing_Key_Players"),
        F.count_if(F.col("_inj")).alias("Total_Injured"),
        when_inj("appearances", F.col("_inj") & F.col("_key")).alias("_key_apps"),
        *[F.sum(c).alias(f"_tot_{c}") for c in ["goals", "assists", "np_goals", "yellows", "reds"]],
        *[when_inj(c).alias(f"_inj_{c}") for c in ["goals", "assists", "np_goals", "yellows", "reds"]])
    return agg.select(
        "Team", "Total_Apps", "Missing_Key_Players", "Total_Injured",
        share_pct(F.col("_key_apps"), F.col("Total_Apps")).alias("Missing_Impact_Pct"),
        share_pct(F.col("_inj_goals"), F.col("_tot_goals")).alias("Missing_Goals_Pct"),
        share_pct(F.col("_inj_assists"), F.col("_tot_assists")).alias("Missing_Assists_Pct"),
        share_pct(F.col("_inj_np_goals"), F.col("_tot_np_goals")).alias("Missing_NP_Goals_Pct"),
        share_pct(F.col("_inj_yellows"), F.col("_tot_yellows")).alias("Missing_Yellows_Pct"),
        share_pct(F.col("_inj_reds"), F.col("_tot_reds")).alias("Missing_Reds_Pct"))


def health_tier(health: DataFrame) -> DataFrame:
    """Display tier: 'high', 'moderate' or 'healthy' from impact and key absences."""
    impact, key = F.col("Missing_Impact_Pct"), F.col("Missing_Key_Players")
    tier = (F.when((impact > 15) | (key >= 3), "high")
            .when((impact > 5) | (key >= 1), "moderate").otherwise("healthy"))
    return health.select("Team", tier.alias("tier"))


def roster_view(rows: DataFrame) -> DataFrame:
    """Squad lines with the squad page's display defaults."""
    zero = F.lit(0)
    return with_club(rows).select(
        F.col("_club").alias("team"), "Player",
        F.coalesce("Appearances", F.lit(NOT_USED)).alias("Appearances"),
        F.coalesce("Goals_Scored", zero).alias("Goals_Scored"),
        F.coalesce("Injuries", F.lit("0")).alias("Injuries"),
        F.coalesce("Day_Injured", F.lit("")).alias("Day_Injured"),
        F.coalesce("Missed_Games", zero).alias("Missed_Games"),
        F.coalesce("Expected_Return", F.lit("")).alias("Expected_Return"),
        F.coalesce("Market_Value", F.lit("Unknown")).alias("Market_Value"),
        "source_file", "line_no")


def list_teams(health: DataFrame) -> DataFrame:
    """Clubs with health figures (nulls as 0), ranked by name."""
    from pitchside.operators.ranking import global_rank
    filled = health.select(
        "Team", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                  ["Total_Apps", "Missing_Key_Players", "Total_Injured"]],
        F.coalesce("Missing_Impact_Pct", F.lit(0.0)).alias("Missing_Impact_Pct"))
    ranked = global_rank(filled, [F.col("Team")])
    return ranked.select((F.col("_rank") + 1).cast("int").alias("rank"), "Team", "Total_Apps",
                         "Missing_Key_Players", "Total_Injured", "Missing_Impact_Pct")


def latest_edits(edits: DataFrame) -> DataFrame:
    """The winning edit per (NFC club, player): greatest (edited_at, edit_id)."""
    e = edits.withColumn("team", nfc(F.col("Team")))
    return (e.groupBy("team", F.col("Player").alias("player"))
            .agg(F.max_by(F.struct("Injuries", "Day_Injured", "Missed_Games", "Expected_Return"),
                          F.struct("edited_at", "edit_id")).alias("_edit"),
                 F.max(F.struct("edited_at", "edit_id")).alias("_stamp")))


def apply_edits(players: DataFrame, winning: DataFrame) -> DataFrame:
    """Update-only merge of winning edits into the first squad line of each player.

    ``players`` has the columns of :func:`ingest_rosters`; ``winning`` those
    of :func:`latest_edits`.  Edits of unknown players match nothing.
    """
    first = Window.partitionBy("team", "player").orderBy("source_file", "line_no")
    ranked = players.withColumn("_first", F.row_number().over(first) == 1)
    j = ranked.join(winning.select("team", "player", "_edit"), ["team", "player"], "left")
    hit = F.col("_first") & F.col("_edit").isNotNull()
    return j.select(
        *[c for c in players.columns if c not in
          ("injuries", "day_injured", "missed_games", "expected_return")],
        F.when(hit, F.coalesce(F.col("_edit.Injuries"), F.lit(0))).otherwise(F.col("injuries"))
        .cast("int").alias("injuries"),
        F.when(hit, F.coalesce(F.col("_edit.Day_Injured"), F.lit(""))).otherwise(F.col("day_injured"))
        .alias("day_injured"),
        F.when(hit, F.coalesce(F.col("_edit.Missed_Games"), F.lit(0))).otherwise(F.col("missed_games"))
        .cast("int").alias("missed_games"),
        F.when(hit, F.coalesce(F.col("_edit.Expected_Return"), F.lit(""))).otherwise(
            F.col("expected_return")).alias("expected_return"),
        F.coalesce(hit, F.lit(False)).alias("edited"))


def ignored_edits(players: DataFrame, edits: DataFrame) -> DataFrame:
    """Submitted edits whose (club, player) has no squad line."""
    e = edits.withColumn("team", nfc(F.col("Team"))).withColumn("player", F.col("Player"))
    known = players.select("team", "player").distinct()
    return e.join(known, ["team", "player"], "left_anti")
