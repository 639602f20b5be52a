WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt)
SELECT league, season, 'fixture_id' AS column_name, round_even(100.0 * avg(CASE WHEN fixture_id IS NULL THEN 1.0 ELSE 0.0 END), 2) AS null_pct FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'league_season' AS column_name, round_even(100.0 * avg(CASE WHEN league_season IS NULL THEN 1.0 ELSE 0.0 END), 2) AS null_pct FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'home_team_id' AS column_name, round_even(100.0 * avg(CASE WHEN home_team_id IS NULL THEN 1.0 ELSE 0.0 END), 2) AS null_pct FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'away_team_id' AS column_name, round_even(100.0 * avg(CASE WHEN away_team_id IS NULL THEN 1.0 ELSE 0.0 END), 2) AS null_pct FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'status_short' AS column_name, round_even(100.0 * avg(CASE WHEN status_short IS NULL THEN 1.0 ELSE 0.0 END), 2) AS null_pct FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'goals_home' AS column_name, round_even(100.0 * avg(CASE WHEN goals_home IS NULL THEN 1.0 ELSE 0.0 END), 2) AS null_pct FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'goals_away' AS column_name, round_even(100.0 * avg(CASE WHEN goals_away IS NULL THEN 1.0 ELSE 0.0 END), 2) AS null_pct FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'fixture_ts_utc' AS column_name, round_even(100.0 * avg(CASE WHEN fixture_ts_utc IS NULL THEN 1.0 ELSE 0.0 END), 2) AS null_pct FROM cur GROUP BY league, season
