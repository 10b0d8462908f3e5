"""Reference SQL (DuckDB dialect) for the leaderboard jobs of ``leaderboards``."""

from pitchside.operators.matches_sql import MERGED_CTE

BOARDS_CTE = r"""
bmap AS (
  SELECT league AS a_league, spelling AS a_spelling, min(canonical) AS a_canonical
  FROM team_aliases WHERE source = 'boards' GROUP BY league, spelling
),
raw_boards AS (
  SELECT 'scorers' AS kind, source_file, line_no, coalesce(player, player_name) AS player, team,
    coalesce(goals, goals_scored_gs)::INTEGER AS count,
    coalesce(matches_played, games_played_gp)::INTEGER AS matches_played,
    coalesce(coefficient, average_og)::DOUBLE AS coefficient,
    coalesce(xg, expected_goals_xg)::DOUBLE AS expected
  FROM scorer_rows
  UNION ALL
  SELECT 'assists', source_file, line_no, coalesce(player, player_name), team,
    coalesce(assists, assists_ass)::INTEGER, coalesce(matches_played, games_played_gp)::INTEGER,
    coalesce(coefficient, average_apm)::DOUBLE, coalesce(xa::DOUBLE, expected_assists_xa)::DOUBLE
  FROM assist_rows
),
boards AS (
  SELECT kind,
    CASE WHEN len(runs) >= 2 THEN right(runs[1], 2) || '-' || right(runs[2], 2)
         WHEN len(runs) = 1 AND length(runs[1]) = 4 THEN substr(runs[1], 1, 2) || '-' || substr(runs[1], 3, 2)
         ELSE 'Unknown' END AS season,
    lg AS league, player, coalesce(a_canonical, trim(team)) AS team, count, matches_played, coefficient,
    expected, source_file, line_no
  FROM (SELECT *, split_part(source_file, '/', 2) AS lg,
               regexp_extract_all(regexp_extract(source_file, '([^/]*)$', 1), '\d+') AS runs FROM raw_boards) r
  LEFT JOIN bmap ON a_league = lg AND a_spelling = trim(team)
)"""

INGEST_LEADERBOARDS = "WITH " + BOARDS_CTE + "\nSELECT * FROM boards\n"

OFFENSE_CTE = BOARDS_CTE + r""",
sx AS (SELECT season, team, coalesce(sum(expected), 0.0) AS xg FROM boards WHERE kind = 'scorers' GROUP BY ALL),
ax AS (SELECT season, team, coalesce(sum(expected), 0.0) AS xa FROM boards WHERE kind = 'assists' GROUP BY ALL),
offense AS (
  SELECT coalesce(sx.season, ax.season) AS season, coalesce(sx.team, ax.team) AS team,
    coalesce(xg, 0.0) AS xg, coalesce(xa, 0.0) AS xa, coalesce(xg, 0.0) + coalesce(xa, 0.0) AS offense_index
  FROM sx FULL OUTER JOIN ax ON sx.season = ax.season AND sx.team = ax.team
)"""

OFFENSE_INDEX = "WITH " + OFFENSE_CTE + "\nSELECT * FROM offense\n"

LEADERBOARD_UNMATCHED_TEAMS = "WITH " + MERGED_CTE + ",\n" + BOARDS_CTE + r""",
clubs AS (SELECT DISTINCT league, team FROM (
  SELECT league, "HomeTeam" AS team FROM h UNION ALL SELECT league, "AwayTeam" FROM h))
SELECT kind, season, b.league, b.team, count(*)::BIGINT AS rows, sum(coalesce(expected, 0.0)) AS expected
FROM boards b ANTI JOIN clubs c ON c.league = b.league AND c.team = b.team
GROUP BY kind, season, b.league, b.team
"""
