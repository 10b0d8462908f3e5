"""Reference SQL (DuckDB dialect) for the log enrichments of ``enrich``."""

from pitchside.operators.matches_sql import MERGED_CTE

PRESSING_CTE = r"""
docs AS (
  SELECT payload_id, league AS p_league, season_year,
    json_transform(body, '{"teams": "MAP(VARCHAR, STRUCT(title VARCHAR, history STRUCT(h_a VARCHAR, ppda STRUCT(att DOUBLE, def DOUBLE), ppda_allowed STRUCT(att DOUBLE, def DOUBLE), date VARCHAR)[]))"}') AS doc
  FROM pressing_payloads
),
clubs AS (SELECT payload_id, p_league, season_year, unnest(map_values(doc.teams)) AS club FROM docs),
items AS (SELECT payload_id, p_league, season_year, club.title AS title, unnest(club.history) AS item FROM clubs),
plog AS (
  SELECT payload_id, p_league AS league,
    lpad((season_year % 100)::VARCHAR, 2, '0') || '-' || lpad(((season_year + 1) % 100)::VARCHAR, 2, '0') AS season,
    title AS team, TRY_CAST(item.date AS TIMESTAMP) AS ts, item.h_a AS h_a,
    CASE WHEN item.ppda.def > 0 THEN item.ppda.att / item.ppda.def ELSE 0.0 END AS ppda,
    CASE WHEN item.ppda_allowed.def > 0 THEN item.ppda_allowed.att / item.ppda_allowed.def ELSE 0.0 END AS oppda
  FROM items
),
pmap AS (SELECT league AS a_league, spelling AS a_spelling, min(canonical) AS a_canonical
         FROM team_aliases WHERE source = 'pressing' GROUP BY league, spelling),
mlog AS (SELECT plog.* REPLACE (coalesce(a_canonical, trim(team)) AS team)
         FROM plog LEFT JOIN pmap ON a_league = league AND a_spelling = trim(team))"""

REFEREE_LOG_CTE = r"""
rmap AS (SELECT league AS a_league, spelling AS a_spelling, min(canonical) AS a_canonical
         FROM team_aliases WHERE source = 'referees' GROUP BY league, spelling),
rraw AS (SELECT *, split_part(source_file, '/', 2) AS lg, trim("Date") AS t FROM referee_log),
rlog AS (
  SELECT lg AS league,
    CASE WHEN regexp_matches(t, '^\d{2}/\d{2}/\d{2}$')
           THEN try_strptime(substr(t, 1, 6) || '20' || substr(t, 7, 2), '%d/%m/%Y')::DATE
         WHEN regexp_matches(t, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(t, '%d/%m/%Y')::DATE
         WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}(\s|T|$)')
           THEN try_strptime(substr(t, 1, 10), '%Y-%m-%d')::DATE END AS d,
    coalesce(hm.a_canonical, trim(rraw."HomeTeam")) AS home,
    coalesce(am.a_canonical, trim(rraw."AwayTeam")) AS away,
    "Referee" AS referee, source_file, line_no
  FROM rraw
  LEFT JOIN rmap hm ON hm.a_league = lg AND hm.a_spelling = trim(rraw."HomeTeam")
  LEFT JOIN rmap am ON am.a_league = lg AND am.a_spelling = trim(rraw."AwayTeam")
)"""

MATCH_CANDIDATES_CTE = MERGED_CTE + ",\n" + PRESSING_CTE + ",\n" + REFEREE_LOG_CTE + r""",
pcand AS (
  SELECT h.league, h."Date", h."HomeTeam", h."AwayTeam",
    arg_min(struct_pack(h_a := p.h_a, ppda := p.ppda, oppda := p.oppda), struct_pack(i := p.payload_id, t := p.ts)) AS pick
  FROM h JOIN mlog p ON p.league = h.league AND p.team = h."HomeTeam"
    AND p.ts IS NOT NULL AND abs(p.ts::DATE - h."Date") <= 1
  GROUP BY ALL
),
rcand AS (
  SELECT h.league, h."Date", h."HomeTeam", h."AwayTeam", count(*) AS candidates,
    arg_min_null(r.referee, struct_pack(f := r.source_file, l := r.line_no)) AS chosen,
    list_sort(list(DISTINCT r.referee) FILTER (WHERE r.referee IS NOT NULL)) AS referees
  FROM h JOIN rlog r ON r.league = h.league AND r.d IS NOT NULL AND abs(r.d - h."Date") <= 1
    AND (r.home = h."HomeTeam" OR r.away = h."HomeTeam")
  GROUP BY ALL
),
enriched AS (
  SELECT h.*, p.pick IS NOT NULL AS pressing_hit, r.candidates IS NOT NULL AS referee_hit,
    round_even(CASE WHEN p.pick.h_a = 'h' THEN p.pick.ppda ELSE p.pick.oppda END, 3) AS new_home_ppda,
    round_even(CASE WHEN p.pick.h_a = 'h' THEN p.pick.oppda ELSE p.pick.ppda END, 3) AS new_away_ppda,
    r.chosen AS new_referee, r.candidates, r.referees
  FROM h LEFT JOIN pcand p USING (league, "Date", "HomeTeam", "AwayTeam")
  LEFT JOIN rcand r USING (league, "Date", "HomeTeam", "AwayTeam")
)"""

FLATTEN_PRESSING_PAYLOADS = ("WITH " + PRESSING_CTE
                             + "\nSELECT payload_id, league, season, team, ts, h_a, ppda, oppda FROM plog\n")

ENRICH_PRESSING = "WITH " + MATCH_CANDIDATES_CTE + r"""
SELECT league, "Date", "HomeTeam", "AwayTeam", new_home_ppda AS "Home_PPDA", new_away_ppda AS "Away_PPDA"
FROM enriched
"""

ENRICH_REFEREES = "WITH " + MATCH_CANDIDATES_CTE + r"""
SELECT league, "Date", "HomeTeam", "AwayTeam", new_referee AS "Referee" FROM enriched
"""

ENRICHMENT_COVERAGE = "WITH " + MATCH_CANDIDATES_CTE + r""",
per AS (
  SELECT league, 'pressing' AS enrichment, count(*) AS total, count(*) FILTER (WHERE pressing_hit) AS matched
  FROM enriched GROUP BY league
  UNION ALL
  SELECT league, 'referee', count(*), count(*) FILTER (WHERE referee_hit) FROM enriched GROUP BY league
)
SELECT league, enrichment, total::BIGINT AS total, matched::BIGINT AS matched,
  (total - matched)::BIGINT AS missing, round_even(100.0 * matched / total, 2) AS pct
FROM per
"""

ENRICHMENT_MISSES = "WITH " + MATCH_CANDIDATES_CTE + r"""
SELECT league, "Date", "HomeTeam", "AwayTeam", 'pressing' AS enrichment, source_file, line_no
FROM enriched WHERE NOT pressing_hit
UNION ALL
SELECT league, "Date", "HomeTeam", "AwayTeam", 'referee', source_file, line_no
FROM enriched WHERE NOT referee_hit
"""

REFEREE_LOG_CONFLICTS = "WITH " + MATCH_CANDIDATES_CTE + r"""
SELECT league, "Date", "HomeTeam", "AwayTeam", candidates::BIGINT AS candidates, referees, new_referee AS chosen
FROM enriched WHERE len(referees) >= 2
"""

ENRICH_PRESSING_LOG_REFEREES = "WITH " + PRESSING_CTE + ",\n" + REFEREE_LOG_CTE + r""",
numbered AS (SELECT *, row_number() OVER () AS k FROM mlog),
pick AS (
  SELECT n.k, arg_min_null(r.referee, struct_pack(f := r.source_file, l := r.line_no)) AS referee
  FROM numbered n JOIN rlog r ON r.league = n.league AND r.d IS NOT NULL AND n.ts IS NOT NULL
    AND abs(r.d - n.ts::DATE) <= 1 AND (r.home = n.team OR r.away = n.team)
  GROUP BY n.k
)
SELECT payload_id, league, team, ts, h_a, pick.referee FROM numbered LEFT JOIN pick USING (k)
"""
