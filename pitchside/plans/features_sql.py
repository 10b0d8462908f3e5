"""Reference SQL (DuckDB dialect) for the feature table and the jobs that read it.

Built from the same verified pieces as the per-job reference SQL: merged
matches, club rows and their EMAs, rest days, referee history, offense
index, squad value and squad health.
"""

from pitchside.operators.leaderboards_sql import OFFENSE_CTE
from pitchside.operators.matches_sql import MERGED_CTE
from pitchside.operators.referees_sql import REFEREE_PART
from pitchside.operators.squads_sql import PLAYERS_CTE
from pitchside.operators.teams_sql import FORM_SERIES, TEAM_ROWS_PART, _ema
from pitchside.plans.features import DIFFERENTIALS, FEATURE_COLUMNS, FORM_FEATURES

_HEALTH = ["Missing_Key_Players", "Missing_Impact_Pct", "Missing_Goals_Pct", "Missing_Assists_Pct",
           "Missing_NP_Goals_Pct", "Missing_Yellows_Pct", "Missing_Reds_Pct"]
_FORM_SOURCE = dict((name, src) for name, src in FORM_FEATURES)


def _side(prefix: str, me: str, other: str) -> str:
    cols = []
    for name, src in FORM_FEATURES:
        if src is None:
            cols.append(f"{other}.ema_xg_created AS {prefix}_{name}")
        else:
            cols.append(f"{me}.{src} AS {prefix}_{name}")
    cols += [f"{me}.clean_sheet_rate AS {prefix}_Clean_Sheet_Rate", f"{me}.fts_rate AS {prefix}_FTS_Rate"]
    return ",\n    ".join(cols)


FEATURES_CTE = ("WITH " + MERGED_CTE + TEAM_ROWS_PART + r""",
team_ema AS (
  SELECT league, "Date", team, opponent, is_home,
    """ + ",\n    ".join(_ema(v, 5, n) for v, n in FORM_SERIES) + ",\n    "
    + _ema("clean_sheet::INTEGER", 10, "clean_sheet_rate") + ",\n    "
    + _ema("failed_to_score::INTEGER", 10, "fts_rate") + r"""
  FROM trx
),
td AS (SELECT DISTINCT team, "Date" FROM (
  SELECT "HomeTeam" AS team, "Date" FROM h UNION ALL SELECT "AwayTeam", "Date" FROM h)),
rest AS (SELECT team, "Date",
  coalesce(least("Date" - lag("Date") OVER (PARTITION BY team ORDER BY "Date"), 14), 14)::INTEGER AS days_rest
  FROM td),
pairs AS (
  SELECT league, "Date", "HomeTeam", "AwayTeam",
    least("HomeTeam", "AwayTeam") AS lo, greatest("HomeTeam", "AwayTeam") AS hi,
    CASE WHEN "FTHG" > "FTAG" THEN "HomeTeam" WHEN "FTAG" > "FTHG" THEN "AwayTeam" END AS winner
  FROM h
),
h2h AS (
  SELECT league, "Date", "HomeTeam", "AwayTeam",
    CASE WHEN n = 0 THEN 0.5 ELSE (CASE WHEN "HomeTeam" = lo THEN wins_lo ELSE wins_hi END) / n END AS rate
  FROM (SELECT *, count(*) OVER p AS n, count(*) FILTER (WHERE winner = lo) OVER p AS wins_lo,
               count(*) FILTER (WHERE winner = hi) OVER p AS wins_hi
        FROM pairs WINDOW p AS (PARTITION BY lo, hi ORDER BY "Date", "HomeTeam", league
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
)""" + REFEREE_PART + r""",
refs AS (
  SELECT league, "Date", "HomeTeam", "AwayTeam",
    coalesce(CASE WHEN len(lc) = 0 THEN NULL ELSE list_reduce(lc, lambda acc, x: 0.9047619047619048 * acc + 0.09523809523809523 * x) END, mean_cards) AS ref_cards,
    coalesce(CASE WHEN len(lf) = 0 THEN NULL ELSE list_reduce(lf, lambda acc, x: 0.9047619047619048 * acc + 0.09523809523809523 * x) END, mean_fouls) AS ref_fouls,
    CASE WHEN n = 0 THEN home_win_share ELSE hw / n END AS ref_hw
  FROM hist, means
),
""" + OFFENSE_CTE + ",\n" + PLAYERS_CTE + r""",
values AS (SELECT team, sum(value) AS total_value FROM ptyped GROUP BY team),
fallback AS (SELECT coalesce(median(total_value), 100000000.0) AS v FROM values),
ctx AS (
  SELECT h.*,
    lpad(((CASE WHEN month("Date") >= 8 THEN year("Date") ELSE year("Date") - 1 END) % 100)::VARCHAR, 2, '0')
    || '-' || lpad(((CASE WHEN month("Date") >= 8 THEN year("Date") + 1 ELSE year("Date") END) % 100)::VARCHAR, 2, '0')
    AS dseason
  FROM h
),
assembled AS (
  SELECT ctx.league, ctx."Date", ctx."HomeTeam", ctx."AwayTeam", ctx."FTR",
    CASE WHEN ctx."FTR" = 'H' THEN 2 WHEN ctx."FTR" = 'D' THEN 1 ELSE 0 END AS "Target",
    coalesce(ctx."Referee", 'Unknown') AS "Referee",
    coalesce(ctx."B365H", 2.0) AS "B365H", coalesce(ctx."B365D", 3.0) AS "B365D", coalesce(ctx."B365A", 3.0) AS "B365A",
    refs.ref_cards AS "Ref_Avg_Cards", refs.ref_fouls AS "Ref_Avg_Fouls", refs.ref_hw AS "Ref_Home_Win_Rate",
    """ + _side("Home", "he", "ae") + ",\n    " + _side("Away", "ae", "he") + r""",
    coalesce(hv.total_value, fallback.v) AS "Home_Squad_Value", coalesce(av.total_value, fallback.v) AS "Away_Squad_Value",
    coalesce(ho.offense_index, 0.0) AS "Home_Expected_Offense", coalesce(ao.offense_index, 0.0) AS "Away_Expected_Offense",
    hr.days_rest AS "Home_Days_Rest", ar.days_rest AS "Away_Days_Rest",
    """ + ",\n    ".join(
        [f"CASE WHEN ctx.dseason = '25-26' THEN coalesce(hh.\"{m}\", 0) ELSE 0 END AS \"Home_{m}\"" for m in _HEALTH]
        + [f"CASE WHEN ctx.dseason = '25-26' THEN coalesce(ah.\"{m}\", 0) ELSE 0 END AS \"Away_{m}\"" for m in _HEALTH]) + r""",
    h2h.rate AS "H2H_Home_Win_Rate"
  FROM ctx
  LEFT JOIN team_ema he ON he.league = ctx.league AND he."Date" = ctx."Date" AND he.team = ctx."HomeTeam"
    AND he.opponent = ctx."AwayTeam" AND he.is_home
  LEFT JOIN team_ema ae ON ae.league = ctx.league AND ae."Date" = ctx."Date" AND ae.team = ctx."AwayTeam"
    AND ae.opponent = ctx."HomeTeam" AND NOT ae.is_home
  LEFT JOIN rest hr ON hr.team = ctx."HomeTeam" AND hr."Date" = ctx."Date"
  LEFT JOIN rest ar ON ar.team = ctx."AwayTeam" AND ar."Date" = ctx."Date"
  LEFT JOIN refs ON refs.league = ctx.league AND refs."Date" = ctx."Date" AND refs."HomeTeam" = ctx."HomeTeam"
    AND refs."AwayTeam" = ctx."AwayTeam"
  LEFT JOIN h2h ON h2h.league = ctx.league AND h2h."Date" = ctx."Date" AND h2h."HomeTeam" = ctx."HomeTeam"
    AND h2h."AwayTeam" = ctx."AwayTeam"
  LEFT JOIN values hv ON hv.team = ctx."HomeTeam"
  LEFT JOIN values av ON av.team = ctx."AwayTeam"
  LEFT JOIN offense ho ON ho.season = ctx.dseason AND ho.team = ctx."HomeTeam"
  LEFT JOIN offense ao ON ao.season = ctx.dseason AND ao.team = ctx."AwayTeam"
  LEFT JOIN health hh ON hh."Team" = ctx."HomeTeam"
  LEFT JOIN health ah ON ah."Team" = ctx."AwayTeam"
  CROSS JOIN fallback
),
probs AS (
  SELECT assembled.*,
    CASE WHEN "B365H" = 0 OR "B365D" = 0 OR "B365A" = 0 THEN NULL ELSE (1 / "B365H") / (1 / "B365H" + 1 / "B365D" + 1 / "B365A") END AS "Market_Prob_H",
    CASE WHEN "B365H" = 0 OR "B365D" = 0 OR "B365A" = 0 THEN NULL ELSE (1 / "B365D") / (1 / "B365H" + 1 / "B365D" + 1 / "B365A") END AS "Market_Prob_D",
    CASE WHEN "B365H" = 0 OR "B365D" = 0 OR "B365A" = 0 THEN NULL ELSE (1 / "B365A") / (1 / "B365H" + 1 / "B365D" + 1 / "B365A") END AS "Market_Prob_A",
    """ + ",\n    ".join(f"(\"Home_{src}\" - \"Away_{src}\")::DOUBLE AS \"{d}\"" for d, src in DIFFERENTIALS) + r"""
  FROM assembled
),
ft AS (
  SELECT league, """ + ", ".join(f'"{c}"' for c in FEATURE_COLUMNS) + r"""
  FROM probs WHERE """ + " AND ".join(f'"{c}" IS NOT NULL' for c in FEATURE_COLUMNS) + r"""
)""")

BUILD_FEATURE_TABLE = FEATURES_CTE + "\nSELECT * FROM ft\n"

MATCH_DIFFERENTIALS = (FEATURES_CTE + '\nSELECT league, "Date", "HomeTeam", "AwayTeam", '
                       + ", ".join(f'"{d}"' for d, _ in DIFFERENTIALS) + " FROM ft\n")

LABEL_MATCHES = FEATURES_CTE + r"""
SELECT h.league, h."Date", h."HomeTeam", h."AwayTeam",
  (CASE WHEN h."FTR" = 'H' THEN 2 WHEN h."FTR" = 'D' THEN 1 ELSE 0 END)::INTEGER AS "Target",
  h."FTR" IS NOT NULL AS has_result, ft.league IS NOT NULL AS in_features
FROM h LEFT JOIN ft USING (league, "Date", "HomeTeam", "AwayTeam")
"""

CHRONOLOGICAL_SPLIT = FEATURES_CTE + r""",
franked AS (SELECT league, "Date", "HomeTeam", "AwayTeam",
  (row_number() OVER (ORDER BY "Date", "HomeTeam", "AwayTeam", league) - 1)::BIGINT AS rank,
  count(*) OVER () AS n FROM ft)
SELECT league, "Date", "HomeTeam", "AwayTeam", rank,
  CASE WHEN rank < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM franked
"""

LATEST_TEAM_STATE = FEATURES_CTE + r""",
played AS (
  SELECT "HomeTeam" AS team, "Date", "HomeTeam" AS hmt, "AwayTeam" AS awt, league,
    "Home_EMA_Points" AS p, "Home_EMA_xG_Created" AS xc, "Home_EMA_xG_Conceded" AS xa, "Home_EMA_PPDA" AS pp,
    "Home_EMA_Field_Tilt" AS ti, "Home_Clean_Sheet_Rate" AS cs, "Home_FTS_Rate" AS fts,
    "Home_Squad_Value" AS sv, "Home_Expected_Offense" AS eo FROM ft
  UNION ALL
  SELECT "AwayTeam", "Date", "HomeTeam", "AwayTeam", league, "Away_EMA_Points", "Away_EMA_xG_Created",
    "Away_EMA_xG_Conceded", "Away_EMA_PPDA", "Away_EMA_Field_Tilt", "Away_Clean_Sheet_Rate", "Away_FTS_Rate",
    "Away_Squad_Value", "Away_Expected_Offense" FROM ft
),
last AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY "Date" DESC, hmt DESC, awt DESC, league DESC) AS rn
         FROM played)
SELECT team, "Date" AS last_date, p AS ema_points, xc AS ema_xg_created, xa AS ema_xg_conceded, pp AS ema_ppda,
  ti AS ema_field_tilt, cs AS clean_sheet_rate, fts AS fts_rate, sv AS squad_value, eo AS expected_offense
FROM last WHERE rn = 1
"""

REFEREE_CURRENT_STATS = FEATURES_CTE + r""",
r AS (SELECT *, row_number() OVER (PARTITION BY "Referee" ORDER BY "Date" DESC, "HomeTeam" DESC, "AwayTeam" DESC,
                                   league DESC) AS rn,
             count(*) OVER (PARTITION BY "Referee") AS matches FROM ft)
SELECT "Referee" AS referee, matches::BIGINT AS matches, "Date" AS last_date, "Ref_Avg_Cards" AS ref_avg_cards,
  "Ref_Avg_Fouls" AS ref_avg_fouls, "Ref_Home_Win_Rate" AS ref_home_win_rate
FROM r WHERE rn = 1
"""

MARKET_FAVOURITE_REPORT = CHRONOLOGICAL_SPLIT.replace(r"""SELECT league, "Date", "HomeTeam", "AwayTeam", rank,
  CASE WHEN rank < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM franked
""", r""",
test AS (
  SELECT ft."Target" AS label,
    CASE WHEN "Market_Prob_H" >= greatest("Market_Prob_D", "Market_Prob_A") THEN 2
         WHEN "Market_Prob_D" >= "Market_Prob_A" THEN 1 ELSE 0 END AS prediction
  FROM ft JOIN franked USING (league, "Date", "HomeTeam", "AwayTeam") WHERE rank >= floor(0.8 * n)
),
classes AS (SELECT unnest([0, 1, 2]) AS actual),
per AS (
  SELECT c.actual, count(t.label) AS support, count(*) FILTER (WHERE t.prediction = t.label) AS correct,
    count(*) FILTER (WHERE t.prediction = 0) AS pred_0, count(*) FILTER (WHERE t.prediction = 1) AS pred_1,
    count(*) FILTER (WHERE t.prediction = 2) AS pred_2
  FROM classes c LEFT JOIN test t ON t.label = c.actual GROUP BY c.actual
  UNION ALL
  SELECT -1, count(*), count(*) FILTER (WHERE prediction = label), count(*) FILTER (WHERE prediction = 0),
    count(*) FILTER (WHERE prediction = 1), count(*) FILTER (WHERE prediction = 2) FROM test
)
SELECT actual::INTEGER AS actual, support::BIGINT AS support, correct::BIGINT AS correct, pred_0::BIGINT AS pred_0,
  pred_1::BIGINT AS pred_1, pred_2::BIGINT AS pred_2,
  CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS accuracy
FROM per
""")

EXPANDING_FOLDS = FEATURES_CTE + r""",
franked AS (SELECT (row_number() OVER (ORDER BY "Date", "HomeTeam", "AwayTeam", league) - 1)::BIGINT AS rank,
  count(*) OVER () AS n FROM ft),
train AS (SELECT rank, count(*) OVER () AS m FROM franked WHERE rank < floor(0.8 * n)),
folds AS (SELECT unnest([0, 1, 2]) AS fold),
bounds AS (SELECT fold, rank, m - (3 - fold) * (m // 4) AS lo, m - (2 - fold) * (m // 4) AS hi
           FROM train CROSS JOIN folds)
SELECT fold::INTEGER AS fold, rank, CASE WHEN rank < lo THEN 'train' ELSE 'validate' END AS role
FROM bounds WHERE rank < hi
"""

ENCODE_CATEGORIES = FEATURES_CTE + r""",
firsts AS (
  SELECT 'home' AS field, "HomeTeam" AS value, min(struct_pack(d := "Date", h := "HomeTeam", a := "AwayTeam", l := league)) AS f
  FROM ft GROUP BY "HomeTeam"
  UNION ALL
  SELECT 'away', "AwayTeam", min(struct_pack(d := "Date", h := "HomeTeam", a := "AwayTeam", l := league)) FROM ft GROUP BY "AwayTeam"
  UNION ALL
  SELECT 'referee', "Referee", min(struct_pack(d := "Date", h := "HomeTeam", a := "AwayTeam", l := league)) FROM ft GROUP BY "Referee"
)
SELECT field, value, (row_number() OVER (PARTITION BY field ORDER BY f) - 1)::INTEGER AS code FROM firsts
"""

ATTACH_TEAM_FORM = FEATURES_CTE + r"""
SELECT league, "Date", "HomeTeam", "AwayTeam", "Home_EMA_Points" AS home_ema_points,
  "Away_EMA_Points" AS away_ema_points, "Home_EMA_xG_Created" AS home_ema_xg_created,
  "Away_EMA_xG_Created" AS away_ema_xg_created, "Home_EMA_xG_Conceded" AS home_ema_xg_conceded,
  "Away_EMA_xG_Conceded" AS away_ema_xg_conceded, "Home_Clean_Sheet_Rate" AS home_clean_sheet_rate,
  "Away_Clean_Sheet_Rate" AS away_clean_sheet_rate, "Home_Days_Rest" AS home_days_rest,
  "Away_Days_Rest" AS away_days_rest
FROM assembled
"""

ATTACH_CLUB_CONTEXT = FEATURES_CTE + r"""
SELECT league, "Date", "HomeTeam", "AwayTeam", "Home_Expected_Offense" AS home_expected_offense,
  "Away_Expected_Offense" AS away_expected_offense, "Home_Squad_Value" AS home_squad_value,
  "Away_Squad_Value" AS away_squad_value, "Home_Missing_Impact_Pct"::DOUBLE AS home_missing_impact_pct,
  "Away_Missing_Impact_Pct"::DOUBLE AS away_missing_impact_pct
FROM assembled
"""

REQUESTS_CTE = FEATURES_CTE + r""",
any_alias AS (SELECT spelling, min(canonical) AS c FROM team_aliases WHERE source = 'matches' GROUP BY spelling),
known AS (SELECT "HomeTeam" AS team FROM ft UNION SELECT "AwayTeam" FROM ft),
req AS (
  SELECT r.*, coalesce(ha.c, trim(r.home_team)) AS home, coalesce(aa.c, trim(r.away_team)) AS away
  FROM fixture_requests r
  LEFT JOIN any_alias ha ON ha.spelling = trim(r.home_team)
  LEFT JOIN any_alias aa ON aa.spelling = trim(r.away_team)
),
validated AS (
  SELECT request_id, home AS home_team, away AS away_team,
    coalesce(home_rest_days, 6)::INTEGER AS home_rest_days, coalesce(away_rest_days, 6)::INTEGER AS away_rest_days,
    coalesce(b365h, 2.0) AS b365h, coalesce(b365d, 3.0) AS b365d, coalesce(b365a, 3.0) AS b365a,
    coalesce(referee, 'Unknown') AS referee,
    CASE WHEN home IS NULL OR home = '' OR away IS NULL OR away = '' THEN 'missing team'
         WHEN home = away THEN 'same team'
         WHEN home NOT IN (SELECT team FROM known) OR away NOT IN (SELECT team FROM known) THEN 'unknown team'
    END AS error
  FROM req
)"""

VALIDATE_FIXTURES = REQUESTS_CTE + "\nSELECT * FROM validated\n"

HEAD_TO_HEAD_RATES = REQUESTS_CTE + r""",
met AS (
  SELECT v.request_id, count(h.league) AS meetings,
    count(*) FILTER (WHERE (h."HomeTeam" = v.home_team AND h."FTR" = 'H')
                        OR (h."AwayTeam" = v.home_team AND h."FTR" = 'A')) AS wins
  FROM validated v LEFT JOIN h ON least(h."HomeTeam", h."AwayTeam") = least(v.home_team, v.away_team)
    AND greatest(h."HomeTeam", h."AwayTeam") = greatest(v.home_team, v.away_team)
  WHERE v.error IS NULL GROUP BY v.request_id
)
SELECT request_id, meetings::BIGINT AS meetings,
  CASE WHEN meetings = 0 THEN 0.5 ELSE wins / meetings END AS h2h_home_win_rate
FROM met
"""

LATEST_REFEREE_STATE = FEATURES_CTE + r""",
last_ref AS (
  SELECT "Referee" AS referee, "Ref_Avg_Cards" AS c, "Ref_Avg_Fouls" AS f, "Ref_Home_Win_Rate" AS w,
    row_number() OVER (PARTITION BY "Referee" ORDER BY "Date" DESC, "HomeTeam" DESC, "AwayTeam" DESC, league DESC) AS rn
  FROM ft
),
ref_means AS (SELECT avg("Ref_Avg_Cards") AS c, avg("Ref_Avg_Fouls") AS f, avg("Ref_Home_Win_Rate") AS w FROM ft)
SELECT r.request_id, coalesce(r.referee, 'Unknown') AS referee,
  coalesce(l.c, m.c) AS ref_avg_cards, coalesce(l.f, m.f) AS ref_avg_fouls, coalesce(l.w, m.w) AS ref_home_win_rate
FROM fixture_requests r
LEFT JOIN last_ref l ON l.referee = coalesce(r.referee, 'Unknown') AND l.rn = 1
CROSS JOIN ref_means m
"""
