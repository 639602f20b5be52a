-- Timestamps are returned as zone-less UTC values.
SELECT * REPLACE (timezone('UTC', fixture_ts_utc) AS fixture_ts_utc) FROM (
WITH k AS (SELECT * FROM silver_fixtures WHERE fixture_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY league, season, fixture_id ORDER BY dt DESC) AS rn_,
  min(dt) OVER (PARTITION BY league, season, fixture_id) AS first_dt, count(*) OVER (PARTITION BY league, season, fixture_id) AS versions FROM k)
SELECT league, season, dt, fixture_id, fixture_date_utc, league_id, league_name, league_season, home_team_id, home_team, away_team_id, away_team, status_short, status_long, status_elapsed, goals_home, goals_away, score_ht_home, score_ht_away, venue_name, venue_city, fixture_ts_utc, first_dt, versions FROM r WHERE rn_ = 1
)
