WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt),
fin AS (SELECT * FROM cur WHERE status_short = 'FT')
SELECT league, season, fixture_id, goals_home, goals_away,
  CASE WHEN goals_home - goals_away BETWEEN 1 AND 100 THEN '1' WHEN goals_home = goals_away THEN 'X'
       WHEN goals_home - goals_away BETWEEN -99 AND -1 THEN '2' END AS label_1x2,
  CAST(CASE WHEN goals_home + goals_away >= 3 THEN 1 WHEN goals_home + goals_away < 3 THEN 0 END AS BIGINT) AS label_ou25
FROM fin
