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
v AS (
  SELECT *,
    count(*) OVER wv AS n, sum(gf) OVER wv AS gfs, sum(ga) OVER wv AS gas,
    count(CASE WHEN win_int = 1 THEN 1 END) OVER wv AS w, count(CASE WHEN win_int = 0 THEN 1 END) OVER wv AS d
  FROM tr
  WINDOW wv AS (PARTITION BY league, season, team_id, is_home ORDER BY rn ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT league, season, team_id, fixture_id, is_home, n AS venue_n,
  CASE WHEN n > 0 THEN CAST(gfs AS DOUBLE) / n END AS venue_gf_avg,
  CASE WHEN n > 0 THEN CAST(gas AS DOUBLE) / n END AS venue_ga_avg,
  CASE WHEN n > 0 THEN CAST(3 * w + d AS DOUBLE) / n END AS venue_points_avg,
  CASE WHEN n > 0 THEN CAST(w AS DOUBLE) / n END AS venue_win_rate
FROM v
