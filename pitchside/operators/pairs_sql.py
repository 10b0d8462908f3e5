"""Reference SQL (DuckDB dialect) for the club-pair records of ``pairs``."""

from pitchside.operators.matches_sql import MERGED_CTE

RUNNING_HEAD_TO_HEAD = "WITH " + MERGED_CTE + r""",
w AS (
  SELECT league, "Date", "HomeTeam", "AwayTeam",
    least("HomeTeam", "AwayTeam") AS lo, greatest("HomeTeam", "AwayTeam") AS hi,
    CASE WHEN "FTHG" > "FTAG" THEN "HomeTeam" WHEN "FTAG" > "FTHG" THEN "AwayTeam" END AS winner
  FROM h
), c AS (
  SELECT *, count(*) OVER p AS n,
    count(*) FILTER (WHERE winner = lo) OVER p AS wins_lo,
    count(*) FILTER (WHERE winner = hi) OVER p AS wins_hi
  FROM w
  WINDOW p AS (PARTITION BY lo, hi ORDER BY "Date", "HomeTeam", league
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT league, "Date", "HomeTeam", "AwayTeam",
  CASE WHEN n = 0 THEN 0.5 ELSE (CASE WHEN "HomeTeam" = lo THEN wins_lo ELSE wins_hi END) / n END
    AS h2h_home_win_rate
FROM c
"""

PAIR_RECORDS = "WITH " + MERGED_CTE + r""",
s AS (
  SELECT "HomeTeam" AS team, "AwayTeam" AS opponent, "FTHG" AS gf, "FTAG" AS ga FROM h
  UNION ALL SELECT "AwayTeam", "HomeTeam", "FTAG", "FTHG" FROM h
)
SELECT team, opponent, count(*)::BIGINT AS meetings,
  count(*) FILTER (WHERE gf > ga)::BIGINT AS wins, count(*) FILTER (WHERE gf = ga)::BIGINT AS draws,
  count(*) FILTER (WHERE gf < ga)::BIGINT AS losses,
  count(*) FILTER (WHERE gf > ga) / count(*) AS win_rate
FROM s GROUP BY team, opponent
"""
