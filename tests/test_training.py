"""Standings, training tables and published snapshots on small invented fixtures."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchlake import queries
from pitchlake.operators.standings import standings_before_match
from pitchlake.plans.jobs import Lake
from pitchlake.plans.publishing import run_publish_silver
from pitchlake.plans.training import build_training_table, point_in_time_features, run_build_training_table
from tests.conftest import tables_dir
from tests.test_form import day, fixture, silver_df
from tests.test_predictions import made_up_matches


def test_standings_worked_out_by_hand(spark):
    rows = [
        fixture(1, 10, 20, 2, 0, day(0)),
        fixture(2, 30, 40, 1, 1, day(0)),
        fixture(3, 20, 30, 0, 0, day(1)),
        fixture(4, 10, 50, 1, 0, day(2)),
        fixture(5, 10, 10, 9, 0, day(1)),
        fixture(6, 10, 50, 1, None, day(1)),
    ]
    found = {r.fixture_id: tuple(r)[6:] for r in standings_before_match(silver_df(spark, rows)).collect()}
    assert found == {
        1: (0, 0, 1, 0, 0, 1),
        2: (0, 0, 1, 0, 0, 1),
        # 10 has 3 points, 30 and 40 have 1, 50 hasn't played, 20 is behind it by goal difference.
        3: (1, 0, 5, 1, 1, 2),
        # 10: 3 points; 30: 2; 40: 1; 20: 1 with a worse difference; 50: none.
        4: (1, 3, 1, 0, 0, 5),
    }
    assert standings_before_match(silver_df(spark, [])).count() == 0


def test_training_table_copies_every_measure(spark):
    root = tables_dir("odd")
    key = ("league", "season", "fixture_id")

    def by_key(df, **where):
        rows = [r.asDict() for r in df.collect()]
        return {tuple(r[k] for k in key): r for r in rows if all(r[k] == v for k, v in where.items())}

    table = queries.build_training_table(spark, root)
    found = by_key(table)
    features = by_key(queries.build_features(spark, root))
    assert table.count() == len(found) == len(features) and set(found) == set(features)
    parts = [(features, {c: c for c in ("label_1x2", "label_ou25", "home_l5_gf_avg", "away_streak_unbeaten", "fixture_ts_utc")})]
    parts.append((by_key(queries.team_ratings(spark, root)), {"home_rating": "home_rating", "away_rating": "away_rating"}))
    sides = {f"{side}_{m}": f"{side}_{m}" for side in ("home", "away") for m in ("played", "points", "rank")}
    parts.append((by_key(queries.standings_before_match(spark, root)), sides))
    meetings = {f"h2h_{m}": m for m in ("meetings", "home_wins", "draws", "away_wins", "avg_goals")}
    parts.append((by_key(queries.head_to_head_last5(spark, root)), meetings))
    rest, venue = queries.rest_days(spark, root), queries.home_away_split_form(spark, root)
    for side, home in (("home", True), ("away", False)):
        parts.append((by_key(rest, is_home=home), {f"{side}_{m}": m for m in ("rest_days", "matches_30d")}))
        parts.append((by_key(venue, is_home=home), {f"{side}_venue_points_avg": "venue_points_avg"}))
    for rows, columns in parts:
        for k, row in found.items():
            for name, source in columns.items():
                assert row[name] == (rows[k][source] if k in rows else None), (k, name)


def test_a_score_changes_only_the_labels_of_its_own_row(spark, scratch_dir):
    rows = made_up_matches(60)
    rows[30] |= {"goals_home": 0, "goals_away": 0}
    changed = [dict(r, goals_home=5) if k == 30 else r for k, r in enumerate(rows)]
    first, second = ({r.fixture_id: r.asDict() for r in build_training_table(silver_df(spark, x)).collect()} for x in (rows, changed))
    assert {c for c, v in first[30].items() if second[30][c] != v} == {"label_1x2", "label_ou25"}
    # A rerun replaces the stored table, scopes without a fixture included.
    lk = Lake(scratch_dir)
    assert run_build_training_table(spark, silver_df(spark, rows), lk).count() == 60
    kept = [r for r in rows if r["league"] == 9]
    assert {r.fixture_id for r in run_build_training_table(spark, silver_df(spark, kept), lk).collect()} == {
        r["fixture_id"] for r in kept
    }


def test_later_corrections_dont_reach_the_form(spark):
    old = [fixture(1, 10, 20, 1, 0, day(0), day="2021-03-02")]
    new = [
        fixture(1, 10, 20, 0, 4, day(0), day="2021-03-09"),  # corrected after the second match
        fixture(2, 20, 10, 2, 2, day(5), day="2021-03-09"),
        fixture(3, None, 10, 2, 2, day(20), day="2021-03-09"),
    ]
    found = {r.fixture_id: r for r in point_in_time_features(silver_df(spark, old + new)).collect()}
    assert (found[1].snapshot_dt, found[1].home_l5_n, found[1].home_l5_gf_avg) == (None, 0, None)
    assert found[2].snapshot_dt == dt.date(2021, 3, 2)
    assert (found[2].home_l5_n, found[2].home_l5_ga_avg, found[2].away_l5_points_avg) == (1, 1.0, 3.0)
    assert (found[3].home_l5_n, found[3].away_l5_n, found[3].away_l5_gf_avg) == (0, 2, pytest.approx(1.0))


def test_only_snapshots_that_pass_are_published(spark, scratch_dir):
    def snapshot(date: str, bad: int, league: int = 9, n: int = 100) -> list[dict]:
        return [fixture(k, 1, 1 if k < bad else 2, 1, 0, day(k), day=date, league=league) for k in range(n)]

    lk = Lake(scratch_dir)
    good = snapshot("2021-01-01", 1) + snapshot("2021-01-01", 0, league=10)
    assert run_publish_silver(spark, silver_df(spark, good), lk).count() == 200
    later = silver_df(spark, good[:100] + snapshot("2021-01-02", 2) + snapshot("2021-01-01", 2, league=10))
    published = run_publish_silver(spark, later, lk).select("league", "dt").distinct().collect()
    assert [tuple(r) for r in published] == [(9, dt.date(2021, 1, 1))]
    rejected = spark.read.parquet(lk.rejected_snapshots).orderBy("league").collect()
    assert [(r.league, str(r.dt), r.rule, r.violations) for r in rejected] == [
        (9, "2021-01-02", "self_play", 2),
        (10, "2021-01-01", "self_play", 2),
    ]


def test_measures_are_dealt_out_by_fixture_before_they_are_folded(spark):
    rows = build_training_table(silver_df(spark, made_up_matches(10)))
    assert "REPARTITION_BY_COL" in rows._jdf.queryExecution().executedPlan().toString().split("Union")[0]
