"""The joint quality run on a few invented fixtures."""

from __future__ import annotations

import datetime as dt

from pitchlake.plans import jobs
from pitchlake.plans.quality_run import run_quality
from tests.test_form import day, fixture, silver_df

RUN = dt.datetime(2026, 1, 5, 8, 0, tzinfo=dt.timezone.utc)


def test_one_report_with_sample_rows(spark, scratch_dir):
    rows = [fixture(k, 1, 2, 3, 0, day(k or 0), home_team=" Ä|x ") for k in (7, 5, None, 6)]
    rows += [fixture(1, 1, 2, None, None, None, league=10, status="NS"), fixture(0, 1, 2, 1, 0, day(0), day="2024-12-31")]
    silver, lk = silver_df(spark, rows), jobs.Lake(scratch_dir)
    alone = run_quality(spark, silver.drop("goals_away"), lk)
    assert alone.checks is None
    assert {r.column_name for r in alone.required.collect() if not r.present} == {"goals_away"}
    assert alone.report.where("layer = 'features' OR subject = 'goals_away'").count() == 0

    jobs.run_build_features(spark, silver, lk, RUN)
    run = run_quality(spark, silver, lk)
    found = {(r.league, r.layer, r.metric, r.subject): (r.value, r.text) for r in run.report.collect()}
    assert len(found) == run.report.count()
    assert [found[9, "silver", f"sample_{k}", "fixture_id"] for k in (1, 2, 3)] == [(None, "5"), (None, "6"), (None, "7")]
    assert found[9, "silver", "sample_1", "home_team"] == (None, " Ä|x ")
    assert found[9, "silver", "sample_1", "fixture_ts_utc"] == (None, "2021-03-06T00:00:00Z")
    assert found[10, "silver", "sample_1", "goals_home"] == (None, None)
    assert (10, "silver", "sample_2", "fixture_id") not in found
    assert sum(metric.startswith("sample") for _, _, metric, _ in found) == 4 * 19
    assert found[9, "silver", "rows", ""] == found[9, "features", "rows", ""] == (4.0, None)
    assert {league for league, layer, *_ in found if layer == "features"} == {9}
    assert [(r.league, r.rows) for r in run.checks.collect()] == [(9, 4)]
