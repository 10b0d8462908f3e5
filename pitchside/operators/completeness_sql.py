"""Reference SQL (DuckDB dialect) for the season audit of ``completeness``."""

from pitchside.operators.matches_sql import MERGED_CTE

AUDIT_SEASON_COMPLETENESS = "WITH " + MERGED_CTE + r""",
dated AS (
  SELECT league, "HomeTeam" AS home, "AwayTeam" AS away, source_file, line_no,
    CASE WHEN month("Date") >= 8 THEN year("Date") ELSE year("Date") - 1 END AS start
  FROM h
), names AS (
  SELECT league, start, home AS team FROM dated UNION SELECT league, start, away FROM dated
), clubs AS (
  SELECT * FROM names n WHERE EXISTS (
    FROM team_aliases a WHERE a.source = 'matches' AND a.league = n.league AND a.canonical = n.team)
), lacking AS (
  SELECT a.league, a.start, printf('%02d-%02d', a.start % 100, (a.start + 1) % 100) AS season, a.team AS home, b.team AS away
  FROM clubs a JOIN clubs b ON a.league = b.league AND a.start = b.start AND a.team <> b.team
  WHERE NOT EXISTS (FROM dated d WHERE d.league = a.league AND d.start = a.start AND d.home = a.team AND d.away = b.team)
), candidates AS (
  SELECT l.league, l.season, l.home, l.away, 1 AS place, 'other spelling' AS status, d.source_file, d.line_no
  FROM lacking l JOIN dated d ON d.league = l.league AND d.start = l.start
    AND lower(nfc_normalize(d.home)) = lower(nfc_normalize(l.home)) AND lower(nfc_normalize(d.away)) = lower(nfc_normalize(l.away))
  UNION ALL
  SELECT l.league, l.season, l.home, l.away, 2, 'bad date', c.source_file, c.line_no
  FROM lacking l JOIN (
    SELECT *, regexp_extract_all(regexp_extract(source_file, '([^/]*)$', 1), '\d+') AS runs FROM conformed WHERE "Date" IS NULL
  ) c ON c.league = l.league AND c."HomeTeam" = l.home AND c."AwayTeam" = l.away
    AND l.season = CASE WHEN len(runs) >= 2 THEN right(runs[1], 2) || '-' || right(runs[2], 2)
                        WHEN len(runs) = 1 AND length(runs[1]) = 4 THEN substr(runs[1], 1, 2) || '-' || substr(runs[1], 3, 2) END
  UNION ALL SELECT league, season, home, away, 3, 'missing', NULL, NULL FROM lacking
)
SELECT league, season, home AS home_team, away AS away_team, status, source_file, line_no
FROM candidates
QUALIFY row_number() OVER (PARTITION BY league, season, home, away ORDER BY place, source_file, line_no) = 1
"""
