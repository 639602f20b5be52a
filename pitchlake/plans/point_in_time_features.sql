WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
f AS (
  SELECT s.*, (SELECT max(d.dt) FROM silver_fixtures d WHERE d.league = s.league AND d.season = s.season
               AND d.dt < CAST(timezone('UTC', s.fixture_ts_utc) AS DATE)) AS snapshot_dt
  FROM silver_fixtures s JOIN latest USING (league, season, dt)
  WHERE status_short = 'FT' AND goals_home IS NOT NULL AND goals_away IS NOT NULL AND fixture_ts_utc IS NOT NULL
),
h AS (
  SELECT league, season, dt, fixture_id, fixture_ts_utc AS ts, unnest([home_team_id, away_team_id]) AS team,
    unnest([goals_home, goals_away]) AS gf, unnest([goals_away, goals_home]) AS ga
  FROM silver_fixtures
  WHERE status_short = 'FT' AND goals_home IS NOT NULL AND goals_away IS NOT NULL AND home_team_id <> away_team_id
),
sides AS (
  SELECT league, season, fixture_id, fixture_ts_utc AS ts, snapshot_dt,
    unnest(['home', 'away']) AS side, unnest([home_team_id, away_team_id]) AS team
  FROM f
),
last5 AS (
  SELECT s.league, s.season, s.fixture_id, s.side, h.gf, h.ga
  FROM sides s JOIN h ON h.league = s.league AND h.season = s.season AND h.dt = s.snapshot_dt AND h.team = s.team AND h.ts < s.ts
  QUALIFY row_number() OVER (PARTITION BY s.league, s.season, s.fixture_id, s.side
                             ORDER BY h.ts DESC, h.fixture_id DESC NULLS LAST) <= 5
),
form AS (
  SELECT league, season, fixture_id, side, count(*) AS n, avg(gf) AS gf, avg(ga) AS ga,
    avg(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS points, avg(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS wins
  FROM last5 GROUP BY league, season, fixture_id, side
)
SELECT f.league, f.season, f.fixture_id, timezone('UTC', f.fixture_ts_utc) AS fixture_ts_utc, f.home_team_id, f.away_team_id,
  f.snapshot_dt,
  coalesce(a.n, 0) AS home_l5_n, a.gf AS home_l5_gf_avg, a.ga AS home_l5_ga_avg, a.points AS home_l5_points_avg, a.wins AS home_l5_win_rate,
  coalesce(b.n, 0) AS away_l5_n, b.gf AS away_l5_gf_avg, b.ga AS away_l5_ga_avg, b.points AS away_l5_points_avg, b.wins AS away_l5_win_rate,
  CASE WHEN goals_home - goals_away BETWEEN 1 AND 100 THEN '1' WHEN goals_home = goals_away THEN 'X'
       WHEN goals_home - goals_away BETWEEN -99 AND -1 THEN '2' END AS label_1x2,
  CASE WHEN goals_home + goals_away >= 3 THEN 1 ELSE 0 END AS label_ou25
FROM f
LEFT JOIN form a ON a.league = f.league AND a.season = f.season AND a.fixture_id IS NOT DISTINCT FROM f.fixture_id AND a.side = 'home'
LEFT JOIN form b ON b.league = f.league AND b.season = f.season AND b.fixture_id IS NOT DISTINCT FROM f.fixture_id AND b.side = 'away'
