WITH k AS (SELECT * FROM silver_fixtures WHERE fixture_id IS NOT NULL),
d AS (SELECT DISTINCT league, season, dt FROM silver_fixtures),
r AS (SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY dt DESC) AS rk FROM d),
t AS (SELECT league, season, max(CASE WHEN rk = 1 THEN dt END) AS dt, max(CASE WHEN rk = 2 THEN dt END) AS prev_dt FROM r GROUP BY league, season HAVING count(*) >= 2),
n AS (SELECT k.* FROM k JOIN t ON k.league = t.league AND k.season = t.season AND k.dt = t.dt),
o AS (SELECT k.* FROM k JOIN t ON k.league = t.league AND k.season = t.season AND k.dt = t.prev_dt),
b AS (
  SELECT coalesce(n.league, o.league) AS league, coalesce(n.season, o.season) AS season,
    CASE WHEN o.fixture_id IS NULL THEN 'added' WHEN n.fixture_id IS NULL THEN 'dropped'
         WHEN n.fixture_date_utc IS DISTINCT FROM o.fixture_date_utc OR n.league_id IS DISTINCT FROM o.league_id OR n.league_name IS DISTINCT FROM o.league_name OR n.league_season IS DISTINCT FROM o.league_season OR n.home_team_id IS DISTINCT FROM o.home_team_id OR n.home_team IS DISTINCT FROM o.home_team OR n.away_team_id IS DISTINCT FROM o.away_team_id OR n.away_team IS DISTINCT FROM o.away_team OR n.status_short IS DISTINCT FROM o.status_short OR n.status_long IS DISTINCT FROM o.status_long OR n.status_elapsed IS DISTINCT FROM o.status_elapsed OR n.goals_home IS DISTINCT FROM o.goals_home OR n.goals_away IS DISTINCT FROM o.goals_away OR n.score_ht_home IS DISTINCT FROM o.score_ht_home OR n.score_ht_away IS DISTINCT FROM o.score_ht_away OR n.venue_name IS DISTINCT FROM o.venue_name OR n.venue_city IS DISTINCT FROM o.venue_city OR n.fixture_ts_utc IS DISTINCT FROM o.fixture_ts_utc THEN 'changed' ELSE 'unchanged' END AS kind
  FROM n FULL OUTER JOIN o ON n.league = o.league AND n.season = o.season AND n.fixture_id = o.fixture_id
)
SELECT t.league, t.season, t.prev_dt, t.dt,
  count(CASE WHEN kind = 'added' THEN 1 END) AS added, count(CASE WHEN kind = 'dropped' THEN 1 END) AS dropped,
  count(CASE WHEN kind = 'changed' THEN 1 END) AS changed, count(CASE WHEN kind = 'unchanged' THEN 1 END) AS unchanged
FROM t LEFT JOIN b ON b.league = t.league AND b.season = t.season GROUP BY t.league, t.season, t.prev_dt, t.dt
