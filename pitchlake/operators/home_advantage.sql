WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt),
fin AS (SELECT * FROM cur WHERE status_short = 'FT'),
d AS (SELECT * FROM fin WHERE goals_home IS NOT NULL AND goals_away IS NOT NULL)
SELECT league, season, count(*) AS fixtures,
  count(CASE WHEN goals_home > goals_away THEN 1 END) / count(*) AS home_win_share,
  count(CASE WHEN goals_home = goals_away THEN 1 END) / count(*) AS draw_share,
  count(CASE WHEN goals_home < goals_away THEN 1 END) / count(*) AS away_win_share,
  avg(goals_home) AS home_goals_avg, avg(goals_away) AS away_goals_avg
FROM d GROUP BY league, season
