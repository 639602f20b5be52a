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
summary AS (
  SELECT league, season, team_id, count(*) AS played,
    count(CASE WHEN win_int = 1 THEN 1 END) AS wins, count(CASE WHEN win_int = 0 THEN 1 END) AS draws,
    count(CASE WHEN win_int = -1 THEN 1 END) AS losses,
    CAST(sum(gf) AS BIGINT) AS gf, CAST(sum(ga) AS BIGINT) AS ga
  FROM tr GROUP BY league, season, team_id
),
t AS (SELECT league, season, team_id, played, 3 * wins + draws AS points, gf - ga AS gd, gf FROM summary)
SELECT a.league, a.season, a.team_id,
  1 + (SELECT count(*) FROM t b WHERE b.league = a.league AND b.season = a.season AND
       (b.points > a.points OR (b.points = a.points AND b.gd > a.gd) OR (b.points = a.points AND b.gd = a.gd AND b.gf > a.gf))) AS rank,
  a.played, a.points, a.gd, a.gf
FROM t a
