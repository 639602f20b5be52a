WITH k AS (SELECT * FROM silver_fixtures WHERE fixture_id IS NOT NULL),
p AS (SELECT *, lag(dt) OVER w AS from_dt, lag(status_short) OVER w AS from_status FROM k WINDOW w AS (PARTITION BY league, season, fixture_id ORDER BY dt))
SELECT league, season, from_status, status_short AS to_status, count(*) AS pairs FROM p WHERE from_dt IS NOT NULL
GROUP BY league, season, from_status, status_short
