"""Reference SQL (DuckDB dialect) for the league tables of ``standings``."""

from pitchside.operators.matches_sql import MERGED_CTE

SEASON_STANDINGS = "WITH " + MERGED_CTE + r""",
played AS (
  SELECT *, CASE WHEN month("Date") >= 8 THEN year("Date") ELSE year("Date") - 1 END AS start
  FROM h WHERE "FTHG" IS NOT NULL AND "FTAG" IS NOT NULL
), xg AS (
  SELECT *, 0.3 * coalesce("HST", 0) + 0.07 * (coalesce("HS", 0) - coalesce("HST", 0)) + 0.05 * coalesce("HC", 0) AS home_xg,
    0.3 * coalesce("AST", 0) + 0.07 * (coalesce("AS", 0) - coalesce("AST", 0)) + 0.05 * coalesce("AC", 0) AS away_xg
  FROM played
), sides AS (
  SELECT league, start, "HomeTeam" AS team, "FTHG" AS gf, "FTAG" AS ga, home_xg AS xg, away_xg AS xga, "Home_PPDA" AS ppda FROM xg
  UNION ALL SELECT league, start, "AwayTeam", "FTAG", "FTHG", away_xg, home_xg, "Away_PPDA" FROM xg
), records AS (
  SELECT league, printf('%02d-%02d', start % 100, (start + 1) % 100) AS season, team, count(*)::BIGINT AS matches,
    count(*) FILTER (WHERE gf > ga)::BIGINT AS wins, count(*) FILTER (WHERE gf = ga)::BIGINT AS draws,
    count(*) FILTER (WHERE gf < ga)::BIGINT AS losses, sum(gf)::BIGINT AS goals, sum(ga)::BIGINT AS ga,
    sum(xg) AS xg, sum(xga) AS xga, avg(ppda) AS ppda
  FROM sides GROUP BY league, start, team
)
SELECT *, 3 * wins + draws AS points,
  row_number() OVER (PARTITION BY league, season ORDER BY 3 * wins + draws DESC, goals - ga DESC, goals DESC, team)::INTEGER AS position
FROM records
"""
