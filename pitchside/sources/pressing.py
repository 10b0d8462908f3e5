"""Pressing-statistics documents: landed JSON bodies to a flat log.

Each document holds ``teams -> {title, history[]}``; one log row per
history item.  Documents without ``teams`` (error pages) give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions.dates import season_of_start_year

RATIO = "struct<att: double, def: double>"
BODY_SCHEMA = (
    "struct<teams: map<string, struct<id: string, title: string, history: array<struct<"
    f"h_a: string, xG: double, ppda: {RATIO}, ppda_allowed: {RATIO}, date: string, "
    "result: string>>>>, league: string, season: string>"
)


def _ratio(col: str):
    return F.when(F.col(f"{col}.def") > 0, F.col(f"{col}.att") / F.col(f"{col}.def")).otherwise(F.lit(0.0))


def flatten_pressing_payloads(payloads: DataFrame) -> DataFrame:
    """One row per club history item, with PPDA and PPDA allowed.

    Keeps ``team_pos`` and ``item_pos`` (positions inside the document) so
    payload order can be restored.
    """
    doc = payloads.select("payload_id", "league", "season_year",
                          F.from_json("body", BODY_SCHEMA).alias("doc"))
    teams = doc.select("payload_id", "league", "season_year",
                       F.posexplode(F.map_values("doc.teams")).alias("team_pos", "club"))
    items = teams.select("payload_id", "league", "season_year", "team_pos",
                         F.col("club.title").alias("team"),
                         F.posexplode("club.history").alias("item_pos", "item"))
    return items.select(
        "payload_id", "league", season_of_start_year("season_year").alias("season"), "team",
        F.col("item.date").try_cast("timestamp_ntz").alias("ts"), F.col("item.h_a").alias("h_a"),
        _ratio("item.ppda").alias("ppda"), _ratio("item.ppda_allowed").alias("oppda"),
        "team_pos", "item_pos")


PRESSING_LOG_COLUMNS = ["payload_id", "league", "season", "team", "ts", "h_a", "ppda", "oppda"]
