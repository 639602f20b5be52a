-- Timestamps are returned as zone-less UTC values.
SELECT * REPLACE (timezone('UTC', fixture_ts_utc) AS fixture_ts_utc) FROM (
WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
r AS (SELECT * FROM scope_requests WHERE target IN ('features', 'qa'))
SELECT DISTINCT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season
WHERE EXISTS (SELECT 1 FROM r WHERE r.league = s.league AND (r.season IS NULL OR r.season = s.season)
  AND ((r.dt IS NULL AND s.dt = l.dt) OR r.dt = s.dt) AND (r.status IS NULL OR r.status = s.status_short))
)
