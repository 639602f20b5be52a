-- Timestamps are returned as zone-less UTC values.
SELECT * REPLACE (timezone('UTC', kickoff) AS kickoff) FROM (
WITH k AS (SELECT * FROM silver_fixtures WHERE fixture_id IS NOT NULL),
f AS (SELECT league, season, fixture_id, min(dt) AS first_ft_dt FROM k WHERE status_short = 'FT' GROUP BY league, season, fixture_id),
j AS (SELECT k.*, f.first_ft_dt FROM k JOIN f USING (league, season, fixture_id))
SELECT league, season, fixture_id, max(CASE WHEN dt = first_ft_dt THEN fixture_ts_utc END) AS kickoff, first_ft_dt,
  CAST(first_ft_dt - CAST(timezone('UTC', max(CASE WHEN dt = first_ft_dt THEN fixture_ts_utc END)) AS DATE) AS BIGINT) AS delay_days
FROM j GROUP BY league, season, fixture_id, first_ft_dt
HAVING max(CASE WHEN dt < first_ft_dt AND (status_short IS NULL OR status_short <> 'FT') THEN 1 END) = 1
   AND max(CASE WHEN dt = first_ft_dt THEN fixture_ts_utc END) IS NOT NULL
)
