WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt),
d AS (SELECT league, season, count(DISTINCT dt) AS dates, min(dt) AS first_dt, max(dt) AS latest_dt FROM silver_fixtures GROUP BY league, season),
s AS (SELECT league, season, count(*) AS rows, count(CASE WHEN status_short = 'FT' THEN 1 END) AS finished FROM cur GROUP BY league, season),
tm AS (SELECT league, season, count(DISTINCT t) AS teams FROM (SELECT league, season, home_team_id AS t FROM cur UNION ALL SELECT league, season, away_team_id FROM cur) WHERE t IS NOT NULL GROUP BY league, season)
SELECT d.league, d.season, d.dates, d.first_dt, d.latest_dt, coalesce(s.rows, 0) AS rows, coalesce(s.finished, 0) AS finished, coalesce(tm.teams, 0) AS teams
FROM d LEFT JOIN s USING (league, season) LEFT JOIN tm USING (league, season)
