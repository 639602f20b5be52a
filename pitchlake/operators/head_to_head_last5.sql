WITH latest AS (SELECT league, season, max(dt) AS dt FROM silver_fixtures GROUP BY league, season),
cur AS (SELECT s.* FROM silver_fixtures s JOIN latest l ON s.league = l.league AND s.season = l.season AND s.dt = l.dt),
fin AS (SELECT * FROM cur WHERE status_short = 'FT'),
m AS (
  SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY fixture_ts_utc ASC NULLS LAST, fixture_id ASC NULLS LAST) AS ord
  FROM fin WHERE goals_home IS NOT NULL AND goals_away IS NOT NULL AND home_team_id IS NOT NULL
    AND away_team_id IS NOT NULL AND home_team_id <> away_team_id
),
pairs AS (
  SELECT a.league, a.season, a.fixture_id AS fid, a.ord AS aord, a.home_team_id AS h, a.away_team_id AS aw, b.*,
    row_number() OVER (PARTITION BY a.league, a.season, a.ord ORDER BY b.ord DESC) AS back
  FROM m a JOIN m b ON a.league = b.league AND a.season = b.season AND b.ord < a.ord
    AND least(a.home_team_id, a.away_team_id) = least(b.home_team_id, b.away_team_id)
    AND greatest(a.home_team_id, a.away_team_id) = greatest(b.home_team_id, b.away_team_id)
),
agg AS (
  SELECT league, season, aord, count(*) AS meetings,
    count(CASE WHEN (goals_home > goals_away AND home_team_id = h) OR (goals_away > goals_home AND away_team_id = h) THEN 1 END) AS home_wins,
    count(CASE WHEN goals_home = goals_away THEN 1 END) AS draws,
    count(CASE WHEN (goals_home > goals_away AND home_team_id = aw) OR (goals_away > goals_home AND away_team_id = aw) THEN 1 END) AS away_wins,
    avg(goals_home + goals_away) AS avg_goals
  FROM pairs WHERE back <= 5 GROUP BY league, season, aord
)
SELECT m.league, m.season, m.fixture_id, coalesce(meetings, 0) AS meetings, coalesce(home_wins, 0) AS home_wins,
  coalesce(draws, 0) AS draws, coalesce(away_wins, 0) AS away_wins, avg_goals
FROM m LEFT JOIN agg ON m.league = agg.league AND m.season = agg.season AND m.ord = agg.aord
