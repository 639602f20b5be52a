SELECT league, season, dt, fixture_id, league_id, league_season FROM silver_fixtures
WHERE league_id IS NULL OR league_id <> league OR league_season IS NULL OR league_season <> season
