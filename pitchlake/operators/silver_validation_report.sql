WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt)
SELECT league, season, 'null_fixture_id' AS rule, count(CASE WHEN coalesce(fixture_id IS NULL, false) THEN 1 END) AS violations FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'null_team' AS rule, count(CASE WHEN coalesce(home_team_id IS NULL OR away_team_id IS NULL, false) THEN 1 END) AS violations FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'self_play' AS rule, count(CASE WHEN coalesce(home_team_id = away_team_id, false) THEN 1 END) AS violations FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'ft_null_goals' AS rule, count(CASE WHEN coalesce(status_short = 'FT' AND (goals_home IS NULL OR goals_away IS NULL), false) THEN 1 END) AS violations FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'bad_kickoff' AS rule, count(CASE WHEN coalesce(fixture_ts_utc IS NULL, false) THEN 1 END) AS violations FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'league_mismatch' AS rule, count(CASE WHEN coalesce(league_id IS NULL OR league_id <> league, false) THEN 1 END) AS violations FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'season_mismatch' AS rule, count(CASE WHEN coalesce(league_season IS NULL OR league_season <> season, false) THEN 1 END) AS violations FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'negative_goals' AS rule, count(CASE WHEN coalesce(goals_home < 0 OR goals_away < 0 OR score_ht_home < 0 OR score_ht_away < 0, false) THEN 1 END) AS violations FROM cur GROUP BY league, season
UNION ALL
SELECT league, season, 'ht_above_ft' AS rule, count(CASE WHEN coalesce(score_ht_home > goals_home OR score_ht_away > goals_away, false) THEN 1 END) AS violations FROM cur GROUP BY league, season
