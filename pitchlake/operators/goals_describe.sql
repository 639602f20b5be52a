WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt),
v AS (SELECT league, season, 'goals_home' AS column_name, goals_home AS x FROM cur UNION ALL SELECT league, season, 'goals_away', goals_away FROM cur)
SELECT league, season, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, CAST(min(x) AS DOUBLE) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, CAST(max(x) AS DOUBLE) AS max
FROM v GROUP BY league, season, column_name
