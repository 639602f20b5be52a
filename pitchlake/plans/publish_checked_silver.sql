WITH checked AS (
  SELECT league, season, dt, count(*) AS n, greatest(
    count(*) FILTER (fixture_id IS NULL),
    count(*) FILTER (home_team_id IS NULL OR away_team_id IS NULL),
    count(*) FILTER (home_team_id = away_team_id),
    count(*) FILTER (status_short = 'FT' AND (goals_home IS NULL OR goals_away IS NULL)),
    count(*) FILTER (fixture_ts_utc IS NULL),
    count(*) FILTER (league_id IS NULL OR league_id <> league),
    count(*) FILTER (league_season IS NULL OR league_season <> season),
    count(*) FILTER (goals_home < 0 OR goals_away < 0 OR score_ht_home < 0 OR score_ht_away < 0),
    count(*) FILTER (score_ht_home > goals_home OR score_ht_away > goals_away)) AS worst
  FROM silver_fixtures GROUP BY league, season, dt
),
published AS (SELECT league, season, max(dt) AS dt FROM checked WHERE worst * 100 <= n GROUP BY league, season)
SELECT s.* REPLACE (timezone('UTC', fixture_ts_utc) AS fixture_ts_utc)
FROM silver_fixtures s JOIN published p ON s.league = p.league AND s.season = p.season AND s.dt = p.dt
