SELECT c AS column_name, c IN (SELECT column_name FROM (DESCRIBE silver_fixtures)) AS present FROM (VALUES ('fixture_id'), ('league_season'), ('home_team_id'), ('away_team_id'), ('status_short'), ('goals_home'), ('goals_away'), ('fixture_ts_utc')) t(c)
