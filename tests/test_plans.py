"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from pitchlake import queries
from tests.conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def full_metadata(spark):
    """Scan descriptions in plans are cut at 100 characters unless raised."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")


def test_feature_plan_stays_in_the_jvm_and_pushes_filters(spark):
    full_metadata(spark)
    plan = plan_of(queries.build_features(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in plan
    assert "EqualTo(status_short,FT)" in plan
    assert "IsNotNull(goals_home)" in plan
    # Every window is partitioned (a window without keys runs in one task).
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\]", plan):
        assert spec.strip(), "window without partition keys"


def test_silver_dedup_limits_before_the_shuffle(spark):
    full_metadata(spark)
    plan = plan_of(queries.build_silver(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
    assert "StringEndsWith(path,.json)" in plan


def test_reports_read_only_the_columns_they_need(spark):
    plan = plan_of(queries.null_percent(spark, tables_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("venue_name" not in s and "home_team:" not in s for s in schemas)


def test_only_newest_dates_are_read(spark):
    full_metadata(spark)
    plan = plan_of(queries.silver_scan_latest(spark, tables_dir("sf0.01")))
    assert "In(dt," in plan


def test_sample_ranks_within_hash_buckets_of_a_scope(spark):
    plan = plan_of(queries.sample_fixtures(spark, tables_dir("sf0.001")))
    specs = re.findall(r"Window \[.*?\], \[(.*?)\]", plan)
    assert any("_b" in spec for spec in specs), specs


def test_samples_limit_each_scope_before_the_shuffle(spark):
    plan = plan_of(queries.silver_csv_sample(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
