"""Reference SQL (DuckDB dialect) for the squad jobs of ``squads``."""

AS_OF = "DATE '2026-06-15'"

PLAYERS_CTE = r"""
ptyped AS (
  SELECT source_file, line_no, nfc_normalize(split_part(source_file, '/', 3)) AS team, "Player" AS player,
    coalesce(TRY_CAST("Appearances" AS INTEGER), 0) AS appearances,
    coalesce("Goals_Scored", 0) AS goals, coalesce("Ast", 0) AS assists, coalesce("G_PK", 0) AS np_goals,
    coalesce("CrdY", 0) AS yellows, coalesce("CrdR", 0) AS reds,
    coalesce(TRY_CAST("Injuries" AS INTEGER), 0) AS injuries,
    "Missed_Games" AS missed_games, "Day_Injured" AS day_injured, "Expected_Return" AS expected_return,
    coalesce(CASE WHEN contains(v, 'm') THEN TRY_CAST(replace(v, 'm', '') AS DOUBLE) * 1000000.0
                  WHEN contains(v, 'k') THEN TRY_CAST(replace(v, 'k', '') AS DOUBLE) * 1000.0
                  ELSE TRY_CAST(v AS DOUBLE) END, 0.0) AS value
  FROM (SELECT *, trim(lower(replace("Market_Value", '€', ''))) AS v FROM roster_rows)
),
flagged AS (
  SELECT ptyped.*,
    coalesce(injuries <> 0 AND expected_return IS NOT NULL AND trim(expected_return) <> ''
      AND trim(expected_return) <> 'N/A'
      AND (lower(trim(expected_return)) = 'unknown'
           OR CASE WHEN regexp_matches(trim(expected_return), '^\d{2}/\d{2}/\d{4}$')
                   THEN try_strptime(trim(expected_return), '%d/%m/%Y')::DATE END IS NULL
           OR CASE WHEN regexp_matches(trim(expected_return), '^\d{2}/\d{2}/\d{4}$')
                   THEN try_strptime(trim(expected_return), '%d/%m/%Y')::DATE END > """ + AS_OF + r"""), false)
      AS injured
  FROM ptyped
),
health AS (
  SELECT team AS "Team", sum(appearances)::BIGINT AS "Total_Apps",
    count(*) FILTER (WHERE injured AND appearances >= 15)::BIGINT AS "Missing_Key_Players",
    count(*) FILTER (WHERE injured)::BIGINT AS "Total_Injured",
    CASE WHEN sum(appearances) = 0 THEN 0.0 ELSE round_even(100.0 * coalesce(sum(appearances) FILTER (WHERE injured AND appearances >= 15), 0) / sum(appearances), 2) END AS "Missing_Impact_Pct",
    CASE WHEN sum(goals) = 0 THEN 0.0 ELSE round_even(100.0 * coalesce(sum(goals) FILTER (WHERE injured), 0) / sum(goals), 2) END AS "Missing_Goals_Pct",
    CASE WHEN sum(assists) = 0 THEN 0.0 ELSE round_even(100.0 * coalesce(sum(assists) FILTER (WHERE injured), 0) / sum(assists), 2) END AS "Missing_Assists_Pct",
    CASE WHEN sum(np_goals) = 0 THEN 0.0 ELSE round_even(100.0 * coalesce(sum(np_goals) FILTER (WHERE injured), 0) / sum(np_goals), 2) END AS "Missing_NP_Goals_Pct",
    CASE WHEN sum(yellows) = 0 THEN 0.0 ELSE round_even(100.0 * coalesce(sum(yellows) FILTER (WHERE injured), 0) / sum(yellows), 2) END AS "Missing_Yellows_Pct",
    CASE WHEN sum(reds) = 0 THEN 0.0 ELSE round_even(100.0 * coalesce(sum(reds) FILTER (WHERE injured), 0) / sum(reds), 2) END AS "Missing_Reds_Pct"
  FROM flagged GROUP BY team
)"""

CLEAN_ROSTER_VALUES = "WITH " + PLAYERS_CTE + r"""
SELECT source_file, line_no, team, player, appearances, goals, assists, np_goals, yellows, reds, injuries, value
FROM ptyped
"""

INGEST_ROSTERS = "WITH " + PLAYERS_CTE + r"""
SELECT team, player, appearances, goals, assists, np_goals, yellows, reds, injuries, missed_games,
       day_injured, expected_return, value, source_file, line_no
FROM ptyped
"""

FLAG_INJURIES = "WITH " + PLAYERS_CTE + "\nSELECT source_file, line_no, injured FROM flagged\n"

SQUAD_VALUE = "WITH " + PLAYERS_CTE + "\nSELECT team, sum(value) AS total_value FROM ptyped GROUP BY team\n"

BUILD_SQUAD_HEALTH = "WITH " + PLAYERS_CTE + "\nSELECT * FROM health\n"

HEALTH_TIER = "WITH " + PLAYERS_CTE + r"""
SELECT "Team",
  CASE WHEN "Missing_Impact_Pct" > 15 OR "Missing_Key_Players" >= 3 THEN 'high'
       WHEN "Missing_Impact_Pct" > 5 OR "Missing_Key_Players" >= 1 THEN 'moderate' ELSE 'healthy' END AS tier
FROM health
"""

LIST_TEAMS = "WITH " + PLAYERS_CTE + r"""
SELECT (row_number() OVER (ORDER BY "Team"))::INTEGER AS rank, "Team",
  coalesce("Total_Apps", 0) AS "Total_Apps", coalesce("Missing_Key_Players", 0) AS "Missing_Key_Players",
  coalesce("Total_Injured", 0) AS "Total_Injured", coalesce("Missing_Impact_Pct", 0.0) AS "Missing_Impact_Pct"
FROM health
"""

ROSTER_VIEW = r"""
SELECT nfc_normalize(split_part(source_file, '/', 3)) AS team, "Player",
  coalesce("Appearances", 'Not used during this season') AS "Appearances",
  coalesce("Goals_Scored", 0) AS "Goals_Scored", coalesce("Injuries", '0') AS "Injuries",
  coalesce("Day_Injured", '') AS "Day_Injured", coalesce("Missed_Games", 0) AS "Missed_Games",
  coalesce("Expected_Return", '') AS "Expected_Return", coalesce("Market_Value", 'Unknown') AS "Market_Value",
  source_file, line_no
FROM roster_rows
"""

APPLY_ROSTER_EDITS = "WITH " + PLAYERS_CTE + r""",
win AS (
  SELECT nfc_normalize("Team") AS team, "Player" AS player,
    arg_max(struct_pack(i := "Injuries", d := "Day_Injured", m := "Missed_Games", r := "Expected_Return"),
            struct_pack(t := edited_at, e := edit_id)) AS e
  FROM roster_edits GROUP BY ALL
),
firsts AS (
  SELECT ptyped.*, row_number() OVER (PARTITION BY team, player ORDER BY source_file, line_no) = 1 AS first
  FROM ptyped
)
SELECT source_file, line_no, f.team, f.player,
  CASE WHEN first AND w.e IS NOT NULL THEN coalesce(w.e.i, 0) ELSE injuries END AS injuries,
  CASE WHEN first AND w.e IS NOT NULL THEN coalesce(w.e.d, '') ELSE day_injured END AS day_injured,
  CASE WHEN first AND w.e IS NOT NULL THEN coalesce(w.e.m, 0) ELSE missed_games END AS missed_games,
  CASE WHEN first AND w.e IS NOT NULL THEN coalesce(w.e.r, '') ELSE expected_return END AS expected_return,
  coalesce(first AND w.e IS NOT NULL, false) AS edited
FROM firsts f LEFT JOIN win w ON w.team = f.team AND w.player = f.player
"""
