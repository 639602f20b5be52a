WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt),
fin AS (SELECT * FROM cur WHERE status_short = 'FT'),
d AS (
  SELECT league, season,
    CASE WHEN score_ht_home > score_ht_away THEN '1' WHEN score_ht_home = score_ht_away THEN 'X' ELSE '2' END AS ht_result,
    CASE WHEN goals_home > goals_away THEN '1' WHEN goals_home = goals_away THEN 'X' ELSE '2' END AS ft_result
  FROM fin WHERE goals_home IS NOT NULL AND goals_away IS NOT NULL AND score_ht_home IS NOT NULL AND score_ht_away IS NOT NULL
)
SELECT league, season, ht_result, ft_result, count(*) AS fixtures,
  count(*) / sum(count(*)) OVER (PARTITION BY league, season) AS share
FROM d GROUP BY league, season, ht_result, ft_result
