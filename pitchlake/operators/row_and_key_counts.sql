WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt),
g AS (SELECT league, season, fixture_id, count(*) AS n FROM cur GROUP BY league, season, fixture_id)
SELECT league, season, CAST(sum(n) AS BIGINT) AS rows, count(fixture_id) AS distinct_ids,
  CAST(coalesce(sum(CASE WHEN fixture_id IS NULL THEN n END), 0) AS BIGINT) AS null_ids,
  count(CASE WHEN fixture_id IS NOT NULL AND n > 1 THEN 1 END) AS repeated_ids
FROM g GROUP BY league, season
