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
),
b AS (SELECT *, row_number() OVER (PARTITION BY league, season, team_id ORDER BY rn DESC) AS back FROM tr),
s AS (
  SELECT league, season, team_id, count(*) AS played,
    3 * count(CASE WHEN win_int = 1 THEN 1 END) + count(CASE WHEN win_int = 0 THEN 1 END) AS points,
    CAST(sum(gf) - sum(ga) AS BIGINT) AS gd, CAST(sum(gf) AS BIGINT) AS gf
  FROM b WHERE back <= 5 GROUP BY league, season, team_id
)
SELECT a.league, a.season, a.team_id,
  1 + (SELECT count(*) FROM s x WHERE x.league = a.league AND x.season = a.season AND
       (x.points > a.points OR (x.points = a.points AND x.gd > a.gd) OR (x.points = a.points AND x.gd = a.gd AND x.gf > a.gf))) AS rank,
  a.played, a.points, a.gd, a.gf
FROM s a
