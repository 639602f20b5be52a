WITH k AS (SELECT * FROM silver_fixtures WHERE fixture_id IS NOT NULL),
f AS (SELECT *, CAST(goals_home AS VARCHAR) || '-' || CAST(goals_away AS VARCHAR) AS score FROM k
      WHERE status_short = 'FT' AND goals_home IS NOT NULL AND goals_away IS NOT NULL),
p AS (SELECT *, lag(score) OVER (PARTITION BY league, season, fixture_id ORDER BY dt) AS prev_score FROM f)
SELECT league, season, fixture_id, min(dt) AS first_dt, max(dt) AS final_dt,
  arg_min(score, dt) AS first_score, arg_max(score, dt) AS final_score,
  count(CASE WHEN prev_score IS NOT NULL AND prev_score <> score THEN 1 END) AS changes
FROM p GROUP BY league, season, fixture_id HAVING count(DISTINCT score) > 1
