WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
m AS (
  SELECT s.* FROM silver_fixtures s JOIN latest USING (league, season, dt)
  WHERE status_short = 'FT' AND goals_home IS NOT NULL AND goals_away IS NOT NULL
    AND fixture_ts_utc IS NOT NULL AND home_team_id <> away_team_id
),
sides AS (
  SELECT league, season, fixture_ts_utc AS ts, home_team_id AS team, goals_home AS gf, goals_away AS ga FROM m
  UNION ALL
  SELECT league, season, fixture_ts_utc, away_team_id, goals_away, goals_home FROM m
),
teams AS (SELECT DISTINCT league, season, team FROM sides),
moments AS (SELECT DISTINCT league, season, ts FROM sides),
totals AS (
  SELECT k.league, k.season, k.ts, t.team, count(s.team) AS played,
    coalesce(sum(CASE WHEN s.gf > s.ga THEN 3 WHEN s.gf = s.ga THEN 1 ELSE 0 END), 0) AS points,
    coalesce(sum(s.gf - s.ga), 0) AS gd, coalesce(sum(s.gf), 0) AS gf
  FROM moments k JOIN teams t USING (league, season)
  LEFT JOIN sides s ON s.league = k.league AND s.season = k.season AND s.team = t.team AND s.ts < k.ts
  GROUP BY k.league, k.season, k.ts, t.team
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY league, season, ts ORDER BY points DESC, gd DESC, gf DESC) AS place FROM totals
)
SELECT m.league, m.season, m.fixture_id, timezone('UTC', m.fixture_ts_utc) AS fixture_ts_utc, m.home_team_id, m.away_team_id,
  h.played AS home_played, h.points AS home_points, h.place AS home_rank,
  a.played AS away_played, a.points AS away_points, a.place AS away_rank
FROM m
JOIN ranked h ON h.league = m.league AND h.season = m.season AND h.ts = m.fixture_ts_utc AND h.team = m.home_team_id
JOIN ranked a ON a.league = m.league AND a.season = m.season AND a.ts = m.fixture_ts_utc AND a.team = m.away_team_id
