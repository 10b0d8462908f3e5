"""Reference SQL (DuckDB dialect) for the match-file jobs of ``matches``.

Each constant is one statement over the raw tables, registered as views
under their own names; the tests run it next to the Spark job and compare.
"""

# Shared steps: typed, conformed lines ("conformed") and the merged history ("h").
CONFORMED_CTE = r"""
amap AS (
  SELECT league AS a_league, spelling AS a_spelling, min(canonical) AS a_canonical
  FROM team_aliases WHERE source = 'matches' GROUP BY league, spelling
),
raw AS (
  SELECT *, split_part(source_file, '/', 2) AS lg, trim(Date) AS t,
         coalesce(contains(result, '-'), false) AS has_dash
  FROM season_rows
),
typed AS (
  SELECT raw.*,
    CASE WHEN regexp_matches(t, '^\d{2}/\d{2}/\d{2}$')
           THEN try_strptime(substr(t, 1, 6) || '20' || substr(t, 7, 2), '%d/%m/%Y')::DATE
         WHEN regexp_matches(t, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(t, '%d/%m/%Y')::DATE
         WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}(\s|T|$)')
           THEN try_strptime(substr(t, 1, 10), '%Y-%m-%d')::DATE END AS pdate,
    CASE WHEN has_dash THEN TRY_CAST(trim(split_part(result, '-', 1)) AS INTEGER) ELSE FTHG END AS hg,
    CASE WHEN has_dash THEN TRY_CAST(trim(split_part(result, '-', 2)) AS INTEGER) ELSE FTAG END AS ag
  FROM raw
),
conformed AS (
  SELECT typed.lg AS league, pdate AS "Date",
    coalesce(h.a_canonical, trim(typed.HomeTeam)) AS "HomeTeam",
    coalesce(a.a_canonical, trim(typed.AwayTeam)) AS "AwayTeam",
    hg AS "FTHG", ag AS "FTAG",
    CASE WHEN has_dash AND hg IS NOT NULL AND ag IS NOT NULL
         THEN CASE WHEN hg > ag THEN 'H' WHEN hg = ag THEN 'D' ELSE 'A' END ELSE FTR END AS "FTR",
    "Referee", "HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR",
    "B365H", "B365D", "B365A", "Home_PPDA", "Away_PPDA", source_file, line_no,
    landed_at::TIMESTAMP AS landed_at, typed."Date" AS raw_date
  FROM typed
  LEFT JOIN amap h ON h.a_league = typed.lg AND h.a_spelling = trim(typed.HomeTeam)
  LEFT JOIN amap a ON a.a_league = typed.lg AND a.a_spelling = trim(typed.AwayTeam)
),
kept AS (
  SELECT * FROM conformed WHERE "Date" IS NOT NULL AND "HomeTeam" IS NOT NULL AND "AwayTeam" IS NOT NULL
)"""

MERGED_CTE = CONFORMED_CTE + r""",
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY league, "Date", "HomeTeam", "AwayTeam"
      ORDER BY starts_with(source_file, 'incoming/'),
               CASE WHEN starts_with(source_file, 'incoming/') THEN landed_at END NULLS FIRST,
               source_file, line_no) AS rn
  FROM kept
  WHERE starts_with(source_file, 'seasons/') OR starts_with(source_file, 'incoming/')
),
h AS (
  SELECT league,
    CASE WHEN len(runs) >= 2 THEN right(runs[1], 2) || '-' || right(runs[2], 2)
         WHEN len(runs) = 1 AND length(runs[1]) = 4 THEN substr(runs[1], 1, 2) || '-' || substr(runs[1], 3, 2)
         ELSE 'Unknown' END AS season,
    "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR",
    CASE WHEN starts_with(source_file, 'incoming/') THEN 'Unknown' ELSE "Referee" END AS "Referee",
    "HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR",
    "B365H", "B365D", "B365A", "Home_PPDA", "Away_PPDA",
    CASE WHEN starts_with(source_file, 'incoming/') THEN 'incoming' ELSE 'season' END AS origin,
    source_file, line_no
  FROM (SELECT *, regexp_extract_all(regexp_extract(source_file, '([^/]*)$', 1), '\d+') AS runs
        FROM ranked WHERE rn = 1)
)"""

NORMALIZE_DATES = r"""
WITH d AS (SELECT DISTINCT "Date" AS raw, trim("Date") AS t FROM season_rows WHERE "Date" IS NOT NULL)
SELECT raw,
  CASE WHEN regexp_matches(t, '^\d{2}/\d{2}/\d{2}$')
         THEN try_strptime(substr(t, 1, 6) || '20' || substr(t, 7, 2), '%d/%m/%Y')::DATE
       WHEN regexp_matches(t, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(t, '%d/%m/%Y')::DATE
       WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}(\s|T|$)')
         THEN try_strptime(substr(t, 1, 10), '%Y-%m-%d')::DATE END AS parsed
FROM d
"""

SEASON_FROM_PATH = r"""
WITH p AS (
  SELECT DISTINCT source_file FROM (
    SELECT source_file FROM season_rows UNION ALL SELECT source_file FROM scorer_rows
    UNION ALL SELECT source_file FROM assist_rows)
), r AS (
  SELECT source_file, regexp_extract_all(regexp_extract(source_file, '([^/]*)$', 1), '\d+') AS runs FROM p
)
SELECT source_file,
  CASE WHEN len(runs) >= 2 THEN right(runs[1], 2) || '-' || right(runs[2], 2)
       WHEN len(runs) = 1 AND length(runs[1]) = 4 THEN substr(runs[1], 1, 2) || '-' || substr(runs[1], 3, 2)
       ELSE 'Unknown' END AS season
FROM r
"""

LIST_SOURCE_FILES = r"""
WITH p AS (
  SELECT source_file FROM season_rows UNION ALL SELECT source_file FROM scorer_rows
  UNION ALL SELECT source_file FROM assist_rows UNION ALL SELECT source_file FROM roster_rows
  UNION ALL SELECT source_file FROM referee_log
)
SELECT source_file,
  CASE WHEN contains(lower(source_file), 'scorers') THEN 'scorers'
       WHEN contains(lower(source_file), 'assists') THEN 'assists'
       WHEN starts_with(source_file, 'seasons/') OR starts_with(source_file, 'incoming/') THEN 'matches'
       WHEN ends_with(source_file, 'player_data.csv') THEN 'roster'
       ELSE 'other' END AS kind,
  split_part(source_file, '/', 2) AS league, count(*)::BIGINT AS rows
FROM p GROUP BY source_file
"""

CANONICALIZE_TEAMS = r"""
WITH amap AS (
  SELECT league AS a_league, spelling AS a_spelling, min(canonical) AS a_canonical
  FROM team_aliases WHERE source = 'matches' GROUP BY league, spelling
), r AS (
  SELECT DISTINCT split_part(source_file, '/', 2) AS league, raw FROM (
    SELECT source_file, "HomeTeam" AS raw FROM season_rows
    UNION ALL SELECT source_file, "AwayTeam" FROM season_rows) WHERE raw IS NOT NULL
)
SELECT league, raw, coalesce(a_canonical, trim(raw)) AS canonical, a_canonical IS NOT NULL AS matched
FROM r LEFT JOIN amap ON a_league = league AND a_spelling = trim(raw)
"""

DERIVE_RESULTS = r"""
WITH g AS (
  SELECT source_file, line_no, result,
    CASE WHEN contains(result, '-') THEN TRY_CAST(trim(split_part(result, '-', 1)) AS INTEGER) END AS home_goals,
    CASE WHEN contains(result, '-') THEN TRY_CAST(trim(split_part(result, '-', 2)) AS INTEGER) END AS away_goals
  FROM season_rows WHERE result IS NOT NULL
)
SELECT *, CASE WHEN home_goals IS NULL OR away_goals IS NULL THEN NULL
               WHEN home_goals > away_goals THEN 'H' WHEN home_goals = away_goals THEN 'D' ELSE 'A' END AS ftr
FROM g
"""

INGEST_SEASON_FILES = "WITH " + CONFORMED_CTE + r"""
SELECT league, "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR", "Referee", "HS", "AS", "HST", "AST",
       "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR", "B365H", "B365D", "B365A", "Home_PPDA", "Away_PPDA",
       source_file, line_no, landed_at
FROM kept
"""

QUARANTINE_MATCH_LINES = "WITH " + CONFORMED_CTE + r"""
SELECT source_file, line_no, raw_date,
  CASE WHEN "Date" IS NULL THEN 'bad date' ELSE 'missing team' END AS reason
FROM conformed WHERE "Date" IS NULL OR "HomeTeam" IS NULL OR "AwayTeam" IS NULL
"""

APPEND_INCOMING_MATCHES = "WITH " + MERGED_CTE + "\nSELECT * FROM h\n"

INCOMING_OVERLAP_REPORT = "WITH " + MERGED_CTE + r""",
files AS (SELECT source_file, min(landed_at)::TIMESTAMP AS landed_at FROM season_rows
          WHERE starts_with(source_file, 'incoming/') GROUP BY source_file),
lines AS (SELECT source_file, count(DISTINCT line_no) AS n FROM kept GROUP BY source_file),
added AS (SELECT source_file, count(*) AS n FROM h GROUP BY source_file)
SELECT f.source_file, f.landed_at, coalesce(l.n, 0)::BIGINT AS lines, coalesce(a.n, 0)::BIGINT AS added,
       (coalesce(l.n, 0) - coalesce(a.n, 0))::BIGINT AS existing
FROM files f LEFT JOIN lines l USING (source_file) LEFT JOIN added a USING (source_file)
"""

ASSIGN_SEASON = "WITH " + MERGED_CTE + r"""
SELECT league, "Date", "HomeTeam", "AwayTeam",
  lpad(((CASE WHEN month("Date") >= 8 THEN year("Date") ELSE year("Date") - 1 END) % 100)::VARCHAR, 2, '0')
  || '-' ||
  lpad(((CASE WHEN month("Date") >= 8 THEN year("Date") + 1 ELSE year("Date") END) % 100)::VARCHAR, 2, '0')
  AS season
FROM h
"""

MARKET_PROBABILITIES = "WITH " + MERGED_CTE + r""",
o AS (SELECT league, "Date", "HomeTeam", "AwayTeam",
        coalesce("B365H", 2.0) AS oh, coalesce("B365D", 3.0) AS od, coalesce("B365A", 3.0) AS oa FROM h)
SELECT league, "Date", "HomeTeam", "AwayTeam",
  CASE WHEN oh = 0 OR od = 0 OR oa = 0 THEN NULL ELSE (1 / oh) / (1 / oh + 1 / od + 1 / oa) END AS market_prob_h,
  CASE WHEN oh = 0 OR od = 0 OR oa = 0 THEN NULL ELSE (1 / od) / (1 / oh + 1 / od + 1 / oa) END AS market_prob_d,
  CASE WHEN oh = 0 OR od = 0 OR oa = 0 THEN NULL ELSE (1 / oa) / (1 / oh + 1 / od + 1 / oa) END AS market_prob_a
FROM o
"""

LIST_REFEREES = "WITH " + MERGED_CTE + r""",
r AS (SELECT DISTINCT "Referee" AS referee FROM h WHERE "Referee" IS NOT NULL AND trim("Referee") <> ''),
u AS (SELECT referee, 0 AS last FROM r
      UNION ALL SELECT 'Unknown', 1 WHERE NOT EXISTS (SELECT 1 FROM r WHERE referee = 'Unknown'))
SELECT (row_number() OVER (ORDER BY last, referee COLLATE "binary"))::INTEGER AS position, referee FROM u
"""
