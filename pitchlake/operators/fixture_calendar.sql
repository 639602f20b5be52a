WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt)
SELECT league, season, CAST(date_trunc('week', timezone('UTC', fixture_ts_utc)) AS DATE) AS week_start, count(*) AS fixtures,
  count(CASE WHEN status_short IN ('FT', 'AET', 'PEN') THEN 1 END) AS finished, count(CASE WHEN status_short = 'NS' THEN 1 END) AS pending
FROM cur WHERE fixture_ts_utc IS NOT NULL GROUP BY ALL
