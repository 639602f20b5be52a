WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt)
SELECT league, season, league_season, status_short, count(*) AS rows FROM cur
WHERE league_season IS NOT NULL AND status_short IS NOT NULL GROUP BY league, season, league_season, status_short
