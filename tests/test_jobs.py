"""Writing jobs: round trips, partition-scoped reruns and append-only bronze."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from pitchlake.plans import jobs
from pitchlake.plans import silver as sil
from pitchlake.sources import tables as T
from tests.conftest import assert_same_rows, tables_dir

RUN = dt.datetime(2026, 1, 5, 8, 0, tzinfo=dt.timezone.utc)


def test_upsert_replaces_only_changed_scopes(spark):
    root = tables_dir("sf0.01")
    silver = T.silver(spark, root)
    from pitchlake.plans.features import build_features

    newest = silver.groupBy("league", "season").agg(F.max("dt").alias("dt"))
    older = silver.join(newest, ["league", "season", "dt"], "left_anti")
    stored = build_features(older).join(
        older.groupBy("league", "season").agg(F.max("dt").alias("silver_dt")), ["league", "season"]
    )
    result = jobs.upsert_features(stored, silver).drop("silver_dt")
    full = build_features(silver)
    assert_same_rows(result.collect(), full.select(*result.columns).collect(), result.columns)


def test_bronze_tree_of_json_files_reads_like_the_table(spark, scratch_dir):
    from pitchlake.sources import bronze as B

    root = tables_dir("sf0.001")
    objects = T.bronze(spark, root)
    for r in objects.collect():
        target = os.path.join(scratch_dir, r.path)
        if r.path.endswith("/"):
            os.makedirs(target, exist_ok=True)
            continue
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(r.content)
    files = T.binary_files(spark, os.path.join(scratch_dir, "bronze", "fixtures"))
    cols = ["league", "season", "dt", "pos", "fixture_id", "goals_home", "fixture_ts_utc"]
    from_files = B.bronze_items(files).select(*cols).collect()
    from_table = B.bronze_items(objects).select(*cols).collect()
    assert_same_rows(from_files, from_table, cols)


def test_serving_requests_writes_partitions_and_reports_misses(spark, scratch_dir):
    from pitchlake.plans import requests as rq

    root = tables_dir("sf0.01")
    reqs, objects = T.scope_requests(spark, root), T.bronze(spark, root)
    lk = jobs.Lake(scratch_dir)
    written = jobs.run_serve_silver_requests(spark, reqs, objects, lk)
    expected = rq.run_requested_scopes(reqs, objects)
    assert written.count() == expected.count()
    misses = {r.request_id: r.reason for r in spark.read.parquet(lk.unserved_requests).collect()}
    silver_ids = {r.request_id for r in reqs.where("target = 'silver'").collect()}
    served = {r.request_id for r in reqs.where("target = 'silver'").collect()} - set(misses)
    assert set(misses) <= silver_ids
    assert all(reason in {"no_object", "no_item"} for reason in misses.values())
    assert served


def test_qa_report_runs_without_any_single_required_column(spark):
    from pitchlake.operators import quality
    from pitchlake.schemas import REQUIRED_COLUMNS

    silver = T.silver(spark, tables_dir("sf0.001"))
    for column in REQUIRED_COLUMNS:
        report = quality.qa_silver_report(silver.drop(column))
        assert report.where(F.col("subject") == column).count() == 0
        assert report.count() > 0


def test_backfill_job_writes_every_date(spark, scratch_dir):
    objects = T.bronze(spark, tables_dir("sf0.001"))
    lk = jobs.Lake(scratch_dir)
    stored = jobs.run_build_silver_backfill(spark, objects, lk)
    expected = sil.build_silver_backfill(objects)
    cols = expected.columns
    assert_same_rows(stored.select(*cols).collect(), expected.collect(), cols)


def test_serving_finished_fixtures_leaves_stored_silver_alone(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    objects = spark.read.parquet(f"{folder}/bronze_objects.parquet")
    lk = jobs.Lake(scratch_dir)
    before = jobs.run_build_silver(spark, objects, lk).groupBy("league", "season", "dt").count().collect()
    rows = [(k, "silver", r.league, r.season, "FT", None, RUN) for k, r in enumerate(before)]
    schema = "request_id long, target string, league long, season long, status string, dt date, requested_at timestamp"
    asked = spark.createDataFrame(rows, schema)
    jobs.run_serve_silver_requests(spark, asked, objects, lk)
    stored = spark.read.parquet(lk.silver).groupBy("league", "season", "dt").count().collect()
    assert sorted(map(tuple, stored)) == sorted(map(tuple, before))


def test_misspelt_layers_are_errors(scratch_dir):
    with pytest.raises(AttributeError):
        jobs.Lake(scratch_dir).sliver


def test_repaired_documents_leave_the_quarantine_report(spark, scratch_dir):
    # Made-up documents: the first one is cut off, then complete.
    path = "bronze/fixtures/league=1/season=2024/dt=2024-05-01/fixtures_snapshot_20240501T000000.json"
    schema = "path string, modification_time timestamp, size_bytes long, content binary, league int, season int, dt date"
    lk = jobs.Lake(scratch_dir)
    for text, reported in ((b'{"response": [', 1), (b'{"response": [{"fixture": {"id": 5}}]}', 0)):
        rows = [(path, RUN, len(text), text, 1, 2024, dt.date(2024, 5, 1))]
        jobs.run_build_silver(spark, spark.createDataFrame(rows, schema), lk)
        for report in (lk.quarantine, lk.skipped):
            assert len(glob.glob(f"{report}/league=*")) == reported


def test_current_fixtures_job_replaces_the_table(spark, scratch_dir):
    silver, lk = T.silver(spark, tables_dir("sf0.001")), jobs.Lake(scratch_dir)
    first = jobs.run_current_fixtures(spark, silver, lk).count()
    assert jobs.run_current_fixtures(spark, silver, lk).count() == first > 0


def test_a_corrected_fixture_leaves_the_feature_quarantine(spark, scratch_dir):
    from tests.test_form import day, fixture, silver_df

    lk, first = jobs.Lake(scratch_dir), fixture(1, 1, 2, 1, 0, day(0))
    for goals, reported in ((None, 1), (2, 0)):
        silver = silver_df(spark, [first, fixture(2, 1, 2, goals, 0, day(7))])
        assert jobs.run_build_features(spark, silver, lk, RUN).count() == 2 - reported
        assert len(glob.glob(f"{lk.features_quarantine}/league=*")) == reported


def test_a_scope_without_finished_fixtures_leaves_the_features(spark, scratch_dir):
    from tests.test_form import day, fixture, silver_df

    lk, other = jobs.Lake(scratch_dir), fixture(1, 1, 2, 1, 0, day(0), league=10)
    for k, (status, scopes) in enumerate((("NS", {10}), ("FT", {9, 10}), ("PST", {10}), ("FT", {9, 10}))):
        silver = silver_df(spark, [other, fixture(2, 1, 2, 1, 0, day(7), status=status)])
        for run in (jobs.run_build_features, jobs.run_features_upsert):
            run(spark, silver, lk, RUN + dt.timedelta(days=k))
            assert {r.league for r in jobs.scan_latest_features(spark, lk).collect()} == scopes


def test_a_snapshot_rebuilt_without_items_leaves_silver(spark, scratch_dir):
    # Made-up documents: the second one no longer holds the fixture.
    path = "bronze/fixtures/league=1/season=2024/dt=2024-05-01/fixtures_snapshot_20240501T000000.json"
    schema = "path string, modification_time timestamp, size_bytes long, content binary, league int, season int, dt date"
    lk = jobs.Lake(scratch_dir)
    item = b'{"response": [{"fixture": {"id": 5}}]}'
    for text, rows in ((item, 1), (b'{"response": []}', 0), (item, 1)):
        objects = spark.createDataFrame([(path, RUN, len(text), text, 1, 2024, dt.date(2024, 5, 1))], schema)
        assert jobs.run_build_silver(spark, objects, lk).count() == rows
        assert jobs.stored_silver(spark, lk).count() == rows


def test_history_job_replaces_the_table(spark, scratch_dir):
    silver, lk = T.silver(spark, tables_dir("sf0.001")), jobs.Lake(scratch_dir)
    first = jobs.run_fixture_history(spark, silver, lk).count()
    assert jobs.run_fixture_history(spark, silver, lk).count() == first > 0


def test_upsert_sends_the_changed_scopes_to_the_rows(spark):
    silver = T.silver(spark, tables_dir("sf0.001"))
    stored = jobs.feat.build_features(silver).withColumn("silver_dt", F.lit(dt.date(2000, 1, 1)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.upsert_features(stored, silver)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan


def test_features_of_many_scopes_are_stored_in_few_files(spark, scratch_dir):
    from tests.test_form import day, fixture, silver_df

    lk = jobs.Lake(scratch_dir)
    for leagues, goals in ((range(1, 41), 1), ([7], 0)):
        silver = silver_df(spark, [fixture(k, 1, 2, goals, 0, day(0), league=k) for k in leagues])
        assert jobs.run_build_features(spark, silver, lk, RUN).count() == len(leagues)
        for layer, kind in ((lk.features, "parquet"), (lk.features_samples, "csv"), (lk.checks, "json")):
            assert 0 < len(glob.glob(f"{layer}/**/*.{kind}", recursive=True)) <= 4
        # A later run of one league on the same day leaves the others in every layer.
        assert spark.read.option("header", "true").csv(lk.features_samples).count() == 40
        latest = {r.league: (r.goals_home, r.checks_rows) for r in jobs.scan_latest_features(spark, lk).collect()}
        assert latest == {k: (goals if k in leagues else 1, 1) for k in range(1, 41)}
