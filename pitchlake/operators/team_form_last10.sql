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
fw AS (SELECT *, count(*) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS n_10,
    sum(gf) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS gfs_10,
    sum(ga) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS gas_10,
    count(CASE WHEN win_int = 1 THEN 1 END) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS w_10,
    count(CASE WHEN win_int = 0 THEN 1 END) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS d_10,
    count(CASE WHEN win_int = -1 THEN 1 END) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS l_10 FROM tr)
SELECT league, season, team_id, fixture_id, is_home, CASE WHEN n_10 > 0 THEN CAST(gfs_10 AS DOUBLE) / n_10 END AS l10_gf_avg,
  CASE WHEN n_10 > 0 THEN CAST(gas_10 AS DOUBLE) / n_10 END AS l10_ga_avg,
  CASE WHEN n_10 > 0 THEN CAST(3 * w_10 + d_10 AS DOUBLE) / n_10 END AS l10_points_avg,
  CASE WHEN n_10 > 0 THEN CAST(w_10 AS DOUBLE) / n_10 END AS l10_win_rate,
  CAST(w_10 AS DOUBLE) AS l10_wins, CAST(d_10 AS DOUBLE) AS l10_draws, CAST(l_10 AS DOUBLE) AS l10_losses,
  CAST(gfs_10 AS DOUBLE) AS l10_gf_sum, CAST(gas_10 AS DOUBLE) AS l10_ga_sum FROM fw
