"""Team ratings against a plain loop over matches, and predictions for upcoming fixtures."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitchlake.operators.ratings import team_ratings
from pitchlake.plans.predictions import MIN_MATCHES, predict_upcoming
from tests.test_form import day, fixture, silver_df


def made_up_matches(n: int = 300, seed: int = 1) -> list[dict]:
    """Matches of two leagues and two seasons, several at each kickoff; a side's strength is its number."""
    rng, rows = random.Random(seed), []
    for k in range(n):
        home, away = rng.sample(range(1, 13), 2)
        goals = [min(6, int(rng.expovariate(1 / (0.6 + team / 5)))) for team in (home, away)]
        where = {"league": rng.choice([9, 10]), "season": 2021 + (k > n // 2)}
        rows.append(fixture(k, home, away, *goals, day(k // 4), **where))
    return rows


def plain_elo(rows: list[dict]) -> dict:
    found = {}
    for league in {r["league"] for r in rows}:
        ratings = {}
        matches = [r for r in rows if r["league"] == league]
        for moment in sorted({r["fixture_ts_utc"] for r in matches}):
            before = dict(ratings)
            for r in matches:
                if r["fixture_ts_utc"] != moment:
                    continue
                home, away = r["home_team_id"], r["away_team_id"]
                h, a = before.get(home, 1500), before.get(away, 1500)
                expected = 1 / (1 + 10 ** ((a - h) / 400))
                score = 0.5 + 0.5 * ((r["goals_home"] > r["goals_away"]) - (r["goals_home"] < r["goals_away"]))
                ratings[home] = ratings.get(home, 1500) + 20 * (score - expected)
                ratings[away] = ratings.get(away, 1500) - 20 * (score - expected)
                found[r["fixture_id"]] = (h, a, expected)
    return found


def test_ratings_match_a_plain_loop(spark):
    rows = made_up_matches()
    odd = [
        fixture(1000, 1, 1, 5, 0, day(1)),
        fixture(1001, None, 1, 5, 0, day(1)),
        fixture(1002, 1, 2, None, 0, day(1)),
        fixture(1003, 1, 2, 5, 0, None),
    ]
    found = {r.fixture_id: r for r in team_ratings(silver_df(spark, rows + odd)).collect()}
    expected = plain_elo(rows)
    assert set(found) == set(expected)
    for key, values in expected.items():
        row = found[key]
        assert (row.home_rating, row.away_rating, row.home_expected) == pytest.approx(values, abs=1e-9)
    assert {r["fixture_id"]: r["fixture_ts_utc"] for r in rows} == {k: r.fixture_ts_utc for k, r in found.items()}


def test_a_later_score_changes_no_earlier_rating(spark):
    rows = made_up_matches(60)
    changed = [dict(r, goals_home=9) if r["fixture_ts_utc"] >= day(8) else r for r in rows]
    first, second = ({r.fixture_id: r for r in team_ratings(silver_df(spark, x)).collect()} for x in (rows, changed))
    assert all(first[r["fixture_id"]] == second[r["fixture_id"]] for r in rows if r["fixture_ts_utc"] <= day(8))
    assert first != second


def predicted(spark, rows: list[dict]) -> dict:
    return {r.fixture_id: r for r in predict_upcoming(silver_df(spark, rows)).collect()}


def test_upcoming_fixtures_are_predicted_from_form(spark):
    played = [dict(r, league=9, season=2021) for r in made_up_matches(600)]
    asked = [
        fixture(2000, 12, 1, None, None, day(400), status="NS"),
        fixture(2001, 1, 12, None, None, day(400), status="NS"),
        fixture(2002, 500, None, None, None, day(400), status="NS"),
        fixture(None, 5, 6, None, None, day(400), status="NS"),
    ]
    found = predicted(spark, [*played, *asked, fixture(2003, 1, 2, None, None, None, status="NS")])
    assert set(found) == {2000, 2001, 2002, None}
    assert found[2000].p1 > found[2001].p1 and found[2000].p2 < found[2001].p2
    for r in found.values():
        assert r.p1 + r.px + r.p2 == pytest.approx(1, abs=1e-6) and min(r.p1, r.px, r.p2) >= 0
    assert (found[2002].home_team_id, found[2002].away_team_id, found[2002].fixture_ts_utc) == (500, None, day(400))
    # Goals that are already stored on a target tell nothing.
    leaked = predicted(spark, [*played, *(dict(r, goals_home=9, goals_away=0) for r in asked)])
    assert all(leaked[k].p1 == pytest.approx(r.p1, abs=1e-9) for k, r in found.items())


def test_few_matches_give_the_shares_of_outcomes(spark):
    asked = fixture(2000, 1, 2, None, None, day(400), status="NS")
    assert predicted(spark, [asked])[2000].p1 == pytest.approx(1 / 3)
    rows = [fixture(k, 1, 2, 1, 0, day(k)) for k in range(MIN_MATCHES + 5)]
    found = predicted(spark, [*rows, asked])[2000]
    assert found.p1 == pytest.approx((len(rows) + 1) / (len(rows) + 3))
    assert predict_upcoming(silver_df(spark, [asked]).where(F.lit(False))).count() == 0


def test_form_is_dealt_out_by_fixture_before_it_is_folded(spark):
    from pitchlake.operators.matchups import upcoming_match_features
    from pitchlake.sources import tables
    from tests.conftest import tables_dir

    silver = tables.silver(spark, tables_dir("sf0.001"))
    plan = upcoming_match_features(silver)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan
