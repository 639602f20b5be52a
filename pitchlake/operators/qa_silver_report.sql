WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt),
g AS (SELECT league, season, fixture_id, count(*) AS n FROM cur GROUP BY league, season, fixture_id),
v AS (SELECT league, season, 'goals_home' AS subject, goals_home AS x FROM cur UNION ALL SELECT league, season, 'goals_away', goals_away FROM cur),
st AS (SELECT league, season, CAST(league_season AS VARCHAR) || '|' || status_short AS subject, count(*) AS n FROM cur
       WHERE league_season IS NOT NULL AND status_short IS NOT NULL GROUP BY league, season, league_season, status_short),
str AS (SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY n DESC, subject ASC) AS rk FROM st),
m AS (
  SELECT league, season, 'rows' AS metric, '' AS subject, CAST(sum(n) AS DOUBLE) AS value FROM g GROUP BY league, season
  UNION ALL SELECT league, season, 'distinct_ids', '', CAST(count(fixture_id) AS DOUBLE) FROM g GROUP BY league, season
  UNION ALL SELECT league, season, 'null_pct', 'fixture_id', round_even(100.0 * avg(CASE WHEN fixture_id IS NULL THEN 1.0 ELSE 0.0 END), 2) FROM cur GROUP BY league, season
  UNION ALL SELECT league, season, 'null_pct', 'league_season', round_even(100.0 * avg(CASE WHEN league_season IS NULL THEN 1.0 ELSE 0.0 END), 2) FROM cur GROUP BY league, season
  UNION ALL SELECT league, season, 'null_pct', 'home_team_id', round_even(100.0 * avg(CASE WHEN home_team_id IS NULL THEN 1.0 ELSE 0.0 END), 2) FROM cur GROUP BY league, season
  UNION ALL SELECT league, season, 'null_pct', 'away_team_id', round_even(100.0 * avg(CASE WHEN away_team_id IS NULL THEN 1.0 ELSE 0.0 END), 2) FROM cur GROUP BY league, season
  UNION ALL SELECT league, season, 'null_pct', 'status_short', round_even(100.0 * avg(CASE WHEN status_short IS NULL THEN 1.0 ELSE 0.0 END), 2) FROM cur GROUP BY league, season
  UNION ALL SELECT league, season, 'null_pct', 'goals_home', round_even(100.0 * avg(CASE WHEN goals_home IS NULL THEN 1.0 ELSE 0.0 END), 2) FROM cur GROUP BY league, season
  UNION ALL SELECT league, season, 'null_pct', 'goals_away', round_even(100.0 * avg(CASE WHEN goals_away IS NULL THEN 1.0 ELSE 0.0 END), 2) FROM cur GROUP BY league, season
  UNION ALL SELECT league, season, 'null_pct', 'fixture_ts_utc', round_even(100.0 * avg(CASE WHEN fixture_ts_utc IS NULL THEN 1.0 ELSE 0.0 END), 2) FROM cur GROUP BY league, season
  UNION ALL SELECT league, season, 'count', subject, CAST(count(x) AS DOUBLE) FROM v GROUP BY league, season, subject
  UNION ALL SELECT league, season, 'mean', subject, avg(x) FROM v GROUP BY league, season, subject
  UNION ALL SELECT league, season, 'std', subject, stddev_samp(x) FROM v GROUP BY league, season, subject
  UNION ALL SELECT league, season, 'min', subject, CAST(min(x) AS DOUBLE) FROM v GROUP BY league, season, subject
  UNION ALL SELECT league, season, 'p25', subject, quantile_cont(x, 0.25) FROM v GROUP BY league, season, subject
  UNION ALL SELECT league, season, 'p50', subject, quantile_cont(x, 0.5) FROM v GROUP BY league, season, subject
  UNION ALL SELECT league, season, 'p75', subject, quantile_cont(x, 0.75) FROM v GROUP BY league, season, subject
  UNION ALL SELECT league, season, 'max', subject, CAST(max(x) AS DOUBLE) FROM v GROUP BY league, season, subject
  UNION ALL SELECT league, season, 'status_count', subject, CAST(n AS DOUBLE) FROM str WHERE rk <= 10
)
SELECT m.league, m.season, l.dt, m.metric, m.subject, m.value FROM m JOIN latest l ON m.league = l.league AND m.season = l.season
