WITH layers AS (
  SELECT 'land' AS target, league, season, NULL::DATE AS dt FROM api_responses WHERE http_status = 200
  UNION ALL SELECT 'silver', league, season, dt FROM bronze_objects WHERE path LIKE '%.json'
  UNION ALL SELECT 'features', league, season, dt FROM silver_fixtures
  UNION ALL SELECT 'qa', league, season, dt FROM silver_fixtures
),
missing AS (
  SELECT r.* FROM scope_requests r WHERE NOT EXISTS (
    SELECT 1 FROM layers l WHERE l.target = r.target AND l.league = r.league AND (r.season IS NULL OR l.season = r.season)
      AND (r.dt IS NULL OR l.dt IS NULL OR l.dt = r.dt))
)
SELECT request_id, target, CASE WHEN EXISTS (SELECT 1 FROM layers l WHERE l.target = m.target AND l.league = m.league)
  THEN 'no_data' ELSE 'no_league' END AS reason FROM missing m
