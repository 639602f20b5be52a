-- Timestamps are returned as zone-less UTC values.
SELECT * REPLACE (timezone('UTC', fixture_ts_utc) AS fixture_ts_utc) FROM (
WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt),
fin AS (SELECT * FROM cur WHERE status_short = 'FT'),
tg AS (SELECT * FROM cur WHERE status_short = 'NS' AND fixture_ts_utc IS NOT NULL),
played AS (SELECT * FROM fin WHERE goals_home IS NOT NULL AND goals_away IS NOT NULL AND fixture_ts_utc IS NOT NULL),
side AS (
  SELECT tg.league, tg.season, tg.fixture_id, s.is_home, s.team_id, tg.fixture_ts_utc AS t
  FROM tg, (SELECT true AS is_home UNION ALL SELECT false) s0,
  LATERAL (SELECT s0.is_home AS is_home, CASE WHEN s0.is_home THEN tg.home_team_id ELSE tg.away_team_id END AS team_id) s
),
hist AS (
  SELECT side.league, side.season, side.fixture_id, side.is_home,
    CASE WHEN p.home_team_id = side.team_id THEN p.goals_home ELSE p.goals_away END AS gf,
    CASE WHEN p.home_team_id = side.team_id THEN p.goals_away ELSE p.goals_home END AS ga,
    row_number() OVER (PARTITION BY side.league, side.season, side.fixture_id, side.is_home
                       ORDER BY p.fixture_ts_utc DESC, p.fixture_id DESC) AS back
  FROM side JOIN played p ON p.league = side.league AND p.season = side.season
    AND (p.home_team_id = side.team_id OR p.away_team_id = side.team_id) AND p.fixture_ts_utc < side.t
),
agg AS (
  SELECT league, season, fixture_id, is_home, count(*) AS n, avg(gf) AS gfa, avg(ga) AS gaa,
    avg(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS pts, avg(CASE WHEN gf > ga THEN 1.0 ELSE 0.0 END) AS wr
  FROM hist WHERE back <= 5 GROUP BY league, season, fixture_id, is_home
)
SELECT tg.league, tg.season, tg.fixture_id, tg.fixture_ts_utc, tg.home_team_id, tg.away_team_id,
  coalesce(h.n, 0) AS home_l5_n, h.gfa AS home_l5_gf_avg, h.gaa AS home_l5_ga_avg, CAST(h.pts AS DOUBLE) AS home_l5_points_avg, CAST(h.wr AS DOUBLE) AS home_l5_win_rate,
  coalesce(a.n, 0) AS away_l5_n, a.gfa AS away_l5_gf_avg, a.gaa AS away_l5_ga_avg, CAST(a.pts AS DOUBLE) AS away_l5_points_avg, CAST(a.wr AS DOUBLE) AS away_l5_win_rate
FROM tg
LEFT JOIN agg h ON h.league = tg.league AND h.season = tg.season AND h.fixture_id IS NOT DISTINCT FROM tg.fixture_id AND h.is_home
LEFT JOIN agg a ON a.league = tg.league AND a.season = tg.season AND a.fixture_id IS NOT DISTINCT FROM tg.fixture_id AND NOT a.is_home
)
