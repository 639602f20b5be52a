WITH k AS (SELECT * FROM silver_fixtures WHERE fixture_id IS NOT NULL),
p AS (SELECT *, lag(dt) OVER w AS from_dt, lag(fixture_date_utc) OVER w AS p_fixture_date_utc, lag(status_short) OVER w AS p_status_short, lag(status_elapsed) OVER w AS p_status_elapsed, lag(goals_home) OVER w AS p_goals_home, lag(goals_away) OVER w AS p_goals_away, lag(score_ht_home) OVER w AS p_score_ht_home, lag(score_ht_away) OVER w AS p_score_ht_away, lag(home_team_id) OVER w AS p_home_team_id, lag(away_team_id) OVER w AS p_away_team_id, lag(fixture_ts_utc) OVER w AS p_fixture_ts_utc FROM k WINDOW w AS (PARTITION BY league, season, fixture_id ORDER BY dt)),
c AS (SELECT league, season, fixture_id, from_dt, dt, list_filter([CASE WHEN fixture_date_utc IS DISTINCT FROM p_fixture_date_utc THEN 'fixture_date_utc' END, CASE WHEN status_short IS DISTINCT FROM p_status_short THEN 'status_short' END, CASE WHEN status_elapsed IS DISTINCT FROM p_status_elapsed THEN 'status_elapsed' END, CASE WHEN goals_home IS DISTINCT FROM p_goals_home THEN 'goals_home' END, CASE WHEN goals_away IS DISTINCT FROM p_goals_away THEN 'goals_away' END, CASE WHEN score_ht_home IS DISTINCT FROM p_score_ht_home THEN 'score_ht_home' END, CASE WHEN score_ht_away IS DISTINCT FROM p_score_ht_away THEN 'score_ht_away' END, CASE WHEN home_team_id IS DISTINCT FROM p_home_team_id THEN 'home_team_id' END, CASE WHEN away_team_id IS DISTINCT FROM p_away_team_id THEN 'away_team_id' END, CASE WHEN fixture_ts_utc IS DISTINCT FROM p_fixture_ts_utc THEN 'fixture_ts_utc' END], lambda x: x IS NOT NULL) AS changed FROM p WHERE from_dt IS NOT NULL)
SELECT * FROM c WHERE len(changed) > 0
