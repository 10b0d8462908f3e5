"""Reference SQL (DuckDB dialect) for the club-level views of ``teams``."""

from pitchside.operators.matches_sql import MERGED_CTE

# Two rows per merged match, filled as the feature table reads them (follows MERGED_CTE).
TEAM_ROWS_PART = r""",
sides AS (
  SELECT league, "Date", "HomeTeam" AS team, "AwayTeam" AS opponent, true AS is_home,
         "FTHG" AS gf, "FTAG" AS ga, "HS" AS shots, "HST" AS sot, "HC" AS corners,
         "AS" AS shots_against, "AST" AS sot_against, "AC" AS corners_against, "Home_PPDA" AS ppda FROM h
  UNION ALL
  SELECT league, "Date", "AwayTeam", "HomeTeam", false, "FTAG", "FTHG", "AS", "AST", "AC",
         "HS", "HST", "HC", "Away_PPDA" FROM h
),
tr AS (
  SELECT league, "Date", team, opponent, is_home,
    coalesce(gf, 0) AS gf, coalesce(ga, 0) AS ga, coalesce(shots, 0) AS shots, coalesce(sot, 0) AS sot,
    coalesce(corners, 0) AS corners, coalesce(shots_against, 0) AS shots_against,
    coalesce(sot_against, 0) AS sot_against, coalesce(corners_against, 0) AS corners_against,
    coalesce(ppda, 10.0) AS ppda,
    CASE WHEN gf IS NULL OR ga IS NULL THEN 0 WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points,
    coalesce(gf - ga, 0) AS goal_diff,
    coalesce(ga, 0) = 0 AS clean_sheet, coalesce(gf, 0) = 0 AS failed_to_score
  FROM sides
),
trx AS (
  SELECT *, 0.3 * sot + 0.07 * (shots - sot) + 0.05 * corners AS xg,
    CASE WHEN shots + corners + shots_against + corners_against > 0
         THEN (shots + corners) / (shots + corners + shots_against + corners_against) ELSE 0.5 END AS tilt
  FROM tr
)"""

TEAM_ROWS_CTE = MERGED_CTE + TEAM_ROWS_PART

TEAM_MATCH_ROWS = "WITH " + TEAM_ROWS_CTE + "\nSELECT * FROM tr\n"

XG_PROXY = "WITH " + TEAM_ROWS_CTE + '\nSELECT league, "Date", team, opponent, is_home, xg FROM trx\n'

FIELD_TILT = "WITH " + TEAM_ROWS_CTE + '\nSELECT league, "Date", team, opponent, is_home, tilt FROM trx\n'


def _ema(value: str, span: int, name: str) -> str:
    a = 2.0 / (span + 1)
    hist = (f"list({value}::DOUBLE) OVER (PARTITION BY team ORDER BY \"Date\", opponent, is_home, league "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    return (f"CASE WHEN len({hist}) = 0 THEN NULL ELSE "
            f"list_reduce({hist}, lambda acc, x: {1 - a!r} * acc + {a!r} * x) END AS {name}")


FORM_SERIES = [
    ("points", "ema_points"), ("gf", "ema_gs"), ("ga", "ema_gc"), ("goal_diff", "ema_goal_diff"),
    ("shots", "ema_shots"), ("sot", "ema_sot"), ("corners", "ema_corners"),
    ("shots_against", "ema_shots_conceded"), ("sot_against", "ema_sot_conceded"),
    ("corners_against", "ema_corners_conceded"), ("xg", "ema_xg_created"),
    ("tilt", "ema_field_tilt"), ("ppda", "ema_ppda")]

TEAM_FORM_EMA = ("WITH " + TEAM_ROWS_CTE + "\nSELECT league, \"Date\", team, opponent, is_home,\n  "
                 + ",\n  ".join(_ema(v, 5, n) for v, n in FORM_SERIES) + "\nFROM trx\n")

TEAM_RELIABILITY_EMA = ("WITH " + TEAM_ROWS_CTE + "\nSELECT league, \"Date\", team, opponent, is_home,\n  "
                        + _ema("clean_sheet::INTEGER", 10, "clean_sheet_rate") + ",\n  "
                        + _ema("failed_to_score::INTEGER", 10, "fts_rate") + "\nFROM trx\n")

REST_DAYS = "WITH " + MERGED_CTE + r""",
td AS (SELECT DISTINCT team, "Date" FROM (
  SELECT "HomeTeam" AS team, "Date" FROM h UNION ALL SELECT "AwayTeam", "Date" FROM h))
SELECT team, "Date",
  coalesce(least("Date" - lag("Date") OVER (PARTITION BY team ORDER BY "Date"), 14), 14)::INTEGER AS days_rest
FROM td
"""
