-- Timestamps are returned as zone-less UTC values.
SELECT * REPLACE (timezone('UTC', old_ts) AS old_ts, timezone('UTC', new_ts) AS new_ts) FROM (
WITH k AS (SELECT * FROM silver_fixtures WHERE fixture_id IS NOT NULL),
p AS (SELECT *, lag(dt) OVER w AS from_dt, lag(fixture_ts_utc) OVER w AS old_ts FROM k WINDOW w AS (PARTITION BY league, season, fixture_id ORDER BY dt))
SELECT league, season, fixture_id, dt, old_ts, fixture_ts_utc AS new_ts,
  CAST(epoch_us(fixture_ts_utc) - epoch_us(old_ts) AS DOUBLE) / 3600000000.0 AS shift_hours
FROM p WHERE from_dt IS NOT NULL AND old_ts IS NOT NULL AND fixture_ts_utc IS NOT NULL AND old_ts <> fixture_ts_utc
)
