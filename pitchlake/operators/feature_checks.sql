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
fw AS (
  SELECT *, count(*) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS n_5,
    sum(gf) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS gfs_5,
    sum(ga) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS gas_5,
    count(CASE WHEN win_int = 1 THEN 1 END) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS w_5,
    count(CASE WHEN win_int = 0 THEN 1 END) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS d_5,
    count(CASE WHEN win_int = -1 THEN 1 END) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS l_5,
    rn - 1 - coalesce(max(CASE WHEN win_int <> 1 THEN rn END) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS k_w,
    rn - 1 - coalesce(max(CASE WHEN win_int < 0 THEN rn END) OVER (PARTITION BY league, season, team_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS k_u
  FROM tr
),
form AS (
  SELECT league, season, team_id, fixture_id, is_home, timezone('UTC', fixture_ts_utc) AS fixture_ts_utc,
  CASE WHEN n_5 > 0 THEN CAST(gfs_5 AS DOUBLE) / n_5 END AS l5_gf_avg,
  CASE WHEN n_5 > 0 THEN CAST(gas_5 AS DOUBLE) / n_5 END AS l5_ga_avg,
  CASE WHEN n_5 > 0 THEN CAST(3 * w_5 + d_5 AS DOUBLE) / n_5 END AS l5_points_avg,
  CASE WHEN n_5 > 0 THEN CAST(w_5 AS DOUBLE) / n_5 END AS l5_win_rate,
  CAST(w_5 AS DOUBLE) AS l5_wins, CAST(d_5 AS DOUBLE) AS l5_draws, CAST(l_5 AS DOUBLE) AS l5_losses,
  CAST(gfs_5 AS DOUBLE) AS l5_gf_sum, CAST(gas_5 AS DOUBLE) AS l5_ga_sum,
  CAST(CASE WHEN k_w > 0 THEN k_w + 1 ELSE 0 END AS BIGINT) AS streak_wins,
  CAST(CASE WHEN k_u > 0 THEN k_u + 1 ELSE 0 END AS BIGINT) AS streak_unbeaten
  FROM fw
),
lab AS (
  SELECT *, CASE WHEN goals_home - goals_away BETWEEN 1 AND 100 THEN '1' WHEN goals_home = goals_away THEN 'X'
       WHEN goals_home - goals_away BETWEEN -99 AND -1 THEN '2' END AS label_1x2,
  CAST(CASE WHEN goals_home + goals_away >= 3 THEN 1 ELSE 0 END AS BIGINT) AS label_ou25
  FROM fin WHERE goals_home IS NOT NULL AND goals_away IS NOT NULL
),
features AS (
  SELECT lab.league, lab.season, lab.fixture_id, lab.fixture_date_utc, lab.league_id, lab.league_name, lab.league_season, lab.home_team_id, lab.home_team, lab.away_team_id, lab.away_team, lab.status_short, lab.status_long, lab.status_elapsed, lab.goals_home, lab.goals_away, lab.score_ht_home, lab.score_ht_away, lab.venue_name, lab.venue_city, lab.fixture_ts_utc, lab.label_1x2, lab.label_ou25,
    h.fixture_ts_utc AS home_fixture_ts_utc, h.l5_gf_avg AS home_l5_gf_avg, h.l5_ga_avg AS home_l5_ga_avg, h.l5_points_avg AS home_l5_points_avg, h.l5_win_rate AS home_l5_win_rate, h.l5_wins AS home_l5_wins, h.l5_draws AS home_l5_draws, h.l5_losses AS home_l5_losses, h.l5_gf_sum AS home_l5_gf_sum, h.l5_ga_sum AS home_l5_ga_sum, h.streak_wins AS home_streak_wins, h.streak_unbeaten AS home_streak_unbeaten, h.team_id AS home_home_team_id,
    a.fixture_ts_utc AS away_fixture_ts_utc, a.l5_gf_avg AS away_l5_gf_avg, a.l5_ga_avg AS away_l5_ga_avg, a.l5_points_avg AS away_l5_points_avg, a.l5_win_rate AS away_l5_win_rate, a.l5_wins AS away_l5_wins, a.l5_draws AS away_l5_draws, a.l5_losses AS away_l5_losses, a.l5_gf_sum AS away_l5_gf_sum, a.l5_ga_sum AS away_l5_ga_sum, a.streak_wins AS away_streak_wins, a.streak_unbeaten AS away_streak_unbeaten, a.team_id AS away_away_team_id
  FROM lab
  LEFT JOIN form h ON h.league = lab.league AND h.season = lab.season AND h.fixture_id IS NOT DISTINCT FROM lab.fixture_id AND h.is_home
  LEFT JOIN form a ON a.league = lab.league AND a.season = lab.season AND a.fixture_id IS NOT DISTINCT FROM lab.fixture_id AND NOT a.is_home
),
lc AS (SELECT league, season, coalesce(label_1x2, 'null') AS k, count(*) AS n FROM features GROUP BY league, season, label_1x2)
SELECT f.league, f.season, count(*) AS rows, CAST(47 AS BIGINT) AS cols,
  (SELECT map(list(k ORDER BY k), list(n ORDER BY k)) FROM lc WHERE lc.league = f.league AND lc.season = f.season) AS label_1x2_counts,
  avg(label_ou25) AS ou25_rate,
  ['home_team_id', 'home_team', 'home_fixture_ts_utc', 'home_l5_gf_avg', 'home_l5_ga_avg', 'home_l5_points_avg', 'home_l5_win_rate', 'home_l5_wins'] AS some_home_cols,
  ['away_team_id', 'away_team', 'away_fixture_ts_utc', 'away_l5_gf_avg', 'away_l5_ga_avg', 'away_l5_points_avg', 'away_l5_win_rate', 'away_l5_wins'] AS some_away_cols
FROM features f GROUP BY f.league, f.season
