-- Timestamps are returned as zone-less UTC values.
SELECT * REPLACE (timezone('UTC', fixture_ts_utc) AS fixture_ts_utc) FROM (
WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt),
fin AS (SELECT * FROM cur WHERE status_short = 'FT')
SELECT league, season, dt, fixture_id, fixture_date_utc, league_id, league_name, league_season, home_team_id, home_team, away_team_id, away_team, status_short, status_long, status_elapsed, goals_home, goals_away, score_ht_home, score_ht_away, venue_name, venue_city, fixture_ts_utc FROM fin
)
