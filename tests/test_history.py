"""A stored history brought up to date equals one made anew; documents are shuffled only where few files hold them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pitchlake.operators.snapshots import fixture_history, updated_history
from pitchlake.sources import bronze
from pitchlake.sources import tables as T
from tests.conftest import assert_same_rows, tables_dir
from tests.test_form import day, fixture, silver_df


def snapshots(rng: random.Random, days: list[int], scopes: list[int]) -> dict[tuple, list[dict]]:
    """Made-up snapshots whose fixtures come, go and change; one has no id."""
    return {
        (league, d): [
            fixture(k, 1, 2, rng.choice([None, 1]), 0, day(k or 0), league=league, day=str(dt.date(2025, 1, 1) + dt.timedelta(d)))
            for k in [None, 1, 2, 3]
            if rng.random() < 0.8
        ]
        or [fixture(9, 1, 2, 0, 0, day(9), league=league, day=str(dt.date(2025, 1, 1) + dt.timedelta(d)))]
        for league in scopes
        for d in days
    }


def rows(spark, parts: dict[tuple, list[dict]]):
    return silver_df(spark, [row for part in parts.values() for row in part])


@pytest.mark.parametrize("seed", range(3))
def test_updated_history_equals_a_new_one(spark, seed):
    rng = random.Random(seed)
    old = snapshots(rng, sorted(rng.sample(range(12), 6)), [9, 10])
    new = snapshots(rng, sorted(rng.sample(range(-1, 14), 4)), [9, 11])
    history, added = fixture_history(rows(spark, old)), rows(spark, new)
    merged = updated_history(history, rows(spark, old), added)
    expected = fixture_history(rows(spark, old | new)).where("league <> 10")
    columns = expected.columns
    assert_same_rows(merged.select(*columns).collect(), expected.collect(), columns)
    again = updated_history(merged, rows(spark, old | new), added)
    assert_same_rows(again.select(*columns).collect(), expected.collect(), columns)


def test_documents_in_many_files_are_decoded_where_they_are_read(spark, scratch_dir):
    objects = T.bronze(spark, tables_dir("sf0.001"))
    path = f"{scratch_dir}/bronze"
    objects.repartition(16).write.parquet(path)
    many = bronze.decode_documents(spark.read.parquet(path))
    few = bronze.decode_documents(objects)

    def plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    assert "Exchange" in plan(few) and "Exchange" not in plan(many)
    assert many.agg(F.sum("items")).first() == few.agg(F.sum("items")).first()


def test_history_shuffles_every_value_once(spark):
    silver = T.silver(spark, tables_dir("sf0.001"))
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = fixture_history(silver)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert "lag(venue_city" in plan
    assert "struct(" not in plan
