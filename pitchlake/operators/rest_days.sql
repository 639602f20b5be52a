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
p AS (SELECT *, lag(fixture_ts_utc) OVER (PARTITION BY league, season, team_id ORDER BY rn) AS prev_ts FROM tr)
SELECT a.league, a.season, a.team_id, a.fixture_id, a.is_home,
  CAST(epoch_us(a.fixture_ts_utc) - epoch_us(a.prev_ts) AS DOUBLE) / 86400000000.0 AS rest_days,
  CASE WHEN a.fixture_ts_utc IS NOT NULL THEN
    (SELECT count(*) FROM tr b WHERE b.league = a.league AND b.season = a.season AND b.team_id = a.team_id
       AND b.fixture_ts_utc >= a.fixture_ts_utc - INTERVAL 30 DAY AND b.fixture_ts_utc < a.fixture_ts_utc) END AS matches_30d
FROM p a
