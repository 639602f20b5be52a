WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt),
fin AS (SELECT * FROM cur WHERE status_short = 'FT'),
tmr AS (
  SELECT league, season, fixture_id, true AS is_home, fixture_ts_utc, home_team_id AS team_id,
         away_team_id AS opp_id, goals_home AS gf, goals_away AS ga FROM fin
  UNION ALL
  SELECT league, season, fixture_id, false AS is_home, fixture_ts_utc, away_team_id AS team_id,
         home_team_id AS opp_id, goals_away AS gf, goals_home AS ga FROM fin
),
tm AS (SELECT *, CAST(sign(gf - ga) AS BIGINT) AS win_int FROM tmr),
tr AS (
  SELECT *, row_number() OVER (PARTITION BY league, season, team_id
            ORDER BY fixture_ts_utc ASC NULLS LAST, is_home DESC, fixture_id ASC NULLS LAST) AS rn
  FROM tm WHERE team_id IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL
)
SELECT league, season, team_id, fixture_id, is_home,
  count(*) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS played,
  CAST(sum(CASE WHEN win_int = 1 THEN 3 WHEN win_int = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS points,
  CAST(sum(gf) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS gf,
  CAST(sum(ga) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ga,
  CAST(sum(gf - ga) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS gd
FROM tr
