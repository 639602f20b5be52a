WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt),
fin AS (SELECT * FROM cur WHERE status_short = 'FT'),
tmr AS (
  SELECT league, season, fixture_id, true AS is_home, fixture_ts_utc, home_team_id AS team_id,
         away_team_id AS opp_id, goals_home AS gf, goals_away AS ga FROM fin
  UNION ALL
  SELECT league, season, fixture_id, false AS is_home, fixture_ts_utc, away_team_id AS team_id,
         home_team_id AS opp_id, goals_away AS gf, goals_home AS ga FROM fin
),
tm AS (SELECT *, CAST(sign(gf - ga) AS BIGINT) AS win_int FROM tmr),
tr AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, team_id
            ORDER BY fixture_ts_utc ASC NULLS LAST, is_home DESC, fixture_id ASC NULLS LAST) AS rn
  FROM tm WHERE team_id IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL
),
g AS (
  SELECT *, rn - row_number() OVER (PARTITION BY league, season, team_id, win_int = 1 ORDER BY rn) AS gw,
            rn - row_number() OVER (PARTITION BY league, season, team_id, win_int >= 0 ORDER BY rn) AS gu
  FROM tr
),
runs_w AS (SELECT league, season, team_id, count(*) AS len FROM g WHERE win_int = 1 GROUP BY league, season, team_id, gw),
runs_u AS (SELECT league, season, team_id, count(*) AS len FROM g WHERE win_int >= 0 GROUP BY league, season, team_id, gu),
teams AS (SELECT DISTINCT league, season, team_id FROM tr)
SELECT t.league, t.season, t.team_id,
  coalesce((SELECT max(len) FROM runs_w r WHERE r.league = t.league AND r.season = t.season AND r.team_id = t.team_id), 0) AS longest_wins,
  coalesce((SELECT max(len) FROM runs_u r WHERE r.league = t.league AND r.season = t.season AND r.team_id = t.team_id), 0) AS longest_unbeaten
FROM teams t
