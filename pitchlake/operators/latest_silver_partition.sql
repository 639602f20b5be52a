WITH d AS (SELECT league, season, dt, count(*) AS rows FROM silver_fixtures GROUP BY league, season, dt)
SELECT league, season, max(dt) AS dt, arg_max(rows, dt) AS rows, count(*) - 1 AS older_dates FROM d GROUP BY league, season
