"""Reference SQL (DuckDB dialect) for the referee tendencies of ``referees``."""

from pitchside.operators.matches_sql import MERGED_CTE

# Referee history over the merged matches (follows MERGED_CTE).
REFEREE_PART = r""",
rv AS (
  SELECT league, "Date", "HomeTeam", "AwayTeam", "Referee",
    (coalesce("HY", 0) + coalesce("AY", 0) + coalesce("HR", 0) + coalesce("AR", 0))::DOUBLE AS cards,
    (coalesce("HF", 0) + coalesce("AF", 0))::DOUBLE AS fouls,
    CASE WHEN "FTR" = 'H' THEN 1 ELSE 0 END AS home_win
  FROM h
),
means AS (SELECT avg(cards) AS mean_cards, avg(fouls) AS mean_fouls, avg(home_win) AS home_win_share FROM rv),
hist AS (
  SELECT rv.*,
    CASE WHEN "Referee" IS NULL THEN [] ELSE list(cards) OVER r END AS lc,
    CASE WHEN "Referee" IS NULL THEN [] ELSE list(fouls) OVER r END AS lf,
    CASE WHEN "Referee" IS NULL THEN 0 ELSE count(*) OVER r END AS n,
    CASE WHEN "Referee" IS NULL THEN 0 ELSE coalesce(sum(home_win) OVER r, 0) END AS hw
  FROM rv
  WINDOW r AS (PARTITION BY "Referee" ORDER BY "Date", "HomeTeam", "AwayTeam", league
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

REFEREE_CTE = MERGED_CTE + REFEREE_PART

REFEREE_GLOBAL_MEANS = "WITH " + REFEREE_CTE + "\nSELECT * FROM means\n"

REFEREE_FORM_EMA = "WITH " + REFEREE_CTE + r"""
SELECT league, "Date", "HomeTeam", "AwayTeam",
  coalesce(CASE WHEN len(lc) = 0 THEN NULL
                ELSE list_reduce(lc, lambda acc, x: 0.9047619047619048 * acc + 0.09523809523809523 * x) END,
           mean_cards) AS ref_avg_cards,
  coalesce(CASE WHEN len(lf) = 0 THEN NULL
                ELSE list_reduce(lf, lambda acc, x: 0.9047619047619048 * acc + 0.09523809523809523 * x) END,
           mean_fouls) AS ref_avg_fouls
FROM hist, means
"""

REFEREE_HOME_BIAS = "WITH " + REFEREE_CTE + r"""
SELECT league, "Date", "HomeTeam", "AwayTeam",
  CASE WHEN n = 0 THEN home_win_share ELSE hw / n END AS ref_home_win_rate
FROM hist, means
"""
