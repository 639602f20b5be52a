"""Models, sampling, sketches and request serving, checked by brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pitchlake import queries
from pitchlake.operators import estimates, models, sampling, teams
from pitchlake.plans import features as feat
from pitchlake.plans import requests
from pitchlake.plans import silver as sil
from pitchlake.sources import tables as T
from tests import bronze_model as M
from tests.conftest import assert_same_rows, tables_dir


@pytest.fixture(scope="module")
def split_features(spark):
    feats = feat.build_features(T.silver(spark, tables_dir("sf0.01")))
    return sampling.time_split(feats).cache()


def _base_loss(train_labels, test_labels):
    freq = {k: train_labels.count(k) / len(train_labels) for k in set(train_labels)}
    return sum(-math.log(max(freq.get(y, 0.0), 1e-15)) for y in test_labels) / len(test_labels)


def test_outcome_model_beats_base_rates_and_ignores_test_labels(spark, split_features):
    preds = models.outcome_model_1x2(split_features)
    rows = {r.fixture_id: r for r in preds.collect()}
    test = split_features.where("split = 'test'").select("fixture_id", "label_1x2").collect()
    assert len(rows) == len(test)
    for r in rows.values():
        assert 0 <= min(r.p1, r.px, r.p2) and abs(r.p1 + r.px + r.p2 - 1) < 1e-6
    idx = {"1": "p1", "X": "px", "2": "p2"}
    labelled = [t for t in test if t.label_1x2 is not None]
    loss = sum(-math.log(max(getattr(rows[t.fixture_id], idx[t.label_1x2]), 1e-15)) for t in labelled) / len(labelled)
    train = [r.label_1x2 for r in split_features.where("split = 'train' AND label_1x2 IS NOT NULL").collect()]
    assert loss <= _base_loss(train, [t.label_1x2 for t in labelled])
    flipped = split_features.withColumn(
        "label_1x2", F.when(F.col("split") == "test", F.lit("2")).otherwise(F.col("label_1x2"))
    )
    again = {r.fixture_id: r for r in models.outcome_model_1x2(flipped).collect()}
    for k, r in rows.items():
        assert again[k].p1 == pytest.approx(r.p1, abs=1e-9)


def test_over25_model_beats_base_rate(spark, split_features):
    preds = {r.fixture_id: r.p_over for r in models.over25_model(split_features).collect()}
    test = split_features.where("split = 'test'").select("fixture_id", "label_ou25").collect()
    train = [r.label_ou25 for r in split_features.where("split = 'train'").collect()]
    rate = sum(train) / len(train)
    base = sum(-math.log(rate if t.label_ou25 else 1 - rate) for t in test) / len(test)
    loss = sum(-math.log(max(preds[t.fixture_id] if t.label_ou25 else 1 - preds[t.fixture_id], 1e-15)) for t in test) / len(test)
    assert all(0 <= p <= 1 for p in preds.values())
    assert loss <= base


def test_time_split(spark, split_features):
    rows = split_features.select("fixture_ts_utc", "split").collect()
    trains = [r.fixture_ts_utc for r in rows if r.split == "train"]
    tests = [r.fixture_ts_utc for r in rows if r.split == "test"]
    assert max(trains) < min(tests)
    assert all(r.fixture_ts_utc is None for r in rows if r.split == "excluded")


def test_stratified_sample_sizes_and_reproducibility(spark):
    fx = teams.finished_fixtures(T.silver(spark, tables_dir("odd")))
    sample = sampling.stratified_sample(fx, seed=7)
    counts = {(r.league, r.season): r["count"] for r in fx.where("fixture_id IS NOT NULL").groupBy("league", "season").count().collect()}
    got = {(r.league, r.season): r["count"] for r in sample.groupBy("league", "season").count().collect()}
    assert got == {k: max(1, math.floor(n / 10 + 0.5)) for k, n in counts.items()}
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(
        map(tuple, sampling.stratified_sample(fx.repartition(5), seed=7).collect()), key=str
    )
    assert sample.exceptAll(fx).count() == 0
    assert sample.select("league", "season", "fixture_id").distinct().count() == sample.count()


def test_sketch_estimates_within_bounds(spark):
    silver = T.silver(spark, tables_dir("sf0.1"))
    got = {r.league: r for r in estimates.approx_distinct_counts(silver).collect()}
    exact_f = {r.league: r.n for r in silver.where("fixture_id IS NOT NULL").groupBy("league").agg(F.countDistinct("fixture_id").alias("n")).collect()}
    teams_ = silver.select("league", F.explode(F.array("home_team_id", "away_team_id")).alias("t")).where("t IS NOT NULL")
    exact_t = {r.league: r.n for r in teams_.groupBy("league").agg(F.countDistinct("t").alias("n")).collect()}
    for lg, r in got.items():
        for est, exact in ((r.fixtures, exact_f.get(lg, 0)), (r.teams, exact_t.get(lg, 0))):
            if exact < 1000:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.05 * exact
    q = estimates.approx_goal_quantiles(silver).collect()
    vals = {}
    for r in silver.where("goals_home IS NOT NULL AND goals_away IS NOT NULL").select("league", "season", (F.col("goals_home") + F.col("goals_away")).alias("v")).collect():
        vals.setdefault((r.league, r.season), []).append(r.v)
    for r in q:
        v = vals[(r.league, r.season)]
        n = len(v)
        assert r.n == n
        for p, x in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert x in v
            assert sum(1 for y in v if y <= x) >= p * n - 0.01 * n
            assert sum(1 for y in v if y >= x) >= (1 - p) * n - 0.01 * n


def test_requested_silver_builds_match_python(spark):
    root = tables_dir("sf0.01")
    objects, reqs = T.bronze(spark, root), T.scope_requests(spark, root)
    objs = [r.asDict() for r in objects.collect()]
    files = {(o["league"], o["season"], o["dt"]) for o in objs if o["path"].endswith(".json")}
    newest = {}
    for lg, se, d in files:
        newest[(lg, se)] = max(newest.get((lg, se), d), d)
    wanted = {}
    for r in reqs.where("target = 'silver'").collect():
        for (lg, se), d in newest.items():
            if lg == r.league and (r.season is None or se == r.season):
                day = d if r.dt is None else r.dt
                if (lg, se, day) in files:
                    wanted.setdefault((lg, se, day), []).append(r.status)
    expected = {}
    for part, statuses in wanted.items():
        chosen = [o for o in objs if (o["league"], o["season"], o["dt"]) == part]
        last = {}
        for row in sorted(M.items_of(chosen), key=lambda r: (r["path"], r["pos"])):
            last[row["fixture_id"]] = row
        for row in last.values():
            if any(s is None or s == row["status_short"] for s in statuses):
                expected[(part, row["fixture_id"])] = row
    got = requests.run_requested_scopes(reqs, objects)
    cols = got.columns
    assert_same_rows(got.collect(), [tuple(r[c] for c in cols) for r in expected.values()], cols)


@pytest.mark.parametrize("name", ["build_silver_backfill", "refresh_silver_store", "bronze_partition_inventory"])
def test_bronze_based_queries_run_on_odd_tables(spark, name):
    df = getattr(queries, name)(spark, tables_dir("odd"))
    assert df.count() > 0


def test_backfill_matches_python_per_date(spark):
    objects = T.bronze(spark, tables_dir("odd"))
    last = {}
    for row in sorted(M.items_of([r.asDict() for r in objects.collect()]), key=lambda r: (r["path"], r["pos"])):
        last[(row["league"], row["season"], row["dt"], row["fixture_id"])] = row
    got = sil.build_silver_backfill(objects)
    cols = got.columns
    assert_same_rows(got.collect(), [tuple(r[c] for c in cols) for r in last.values()], cols)


def test_distinct_counts_hold_no_sketch_for_every_league_at_once(spark):
    silver = spark.range(6000).select(
        F.when(F.col("id") < 3000, 1).otherwise(F.col("id")).cast("int").alias("league"),
        F.col("id").alias("fixture_id"), (F.col("id") % 20).alias("home_team_id"), F.lit(None).cast("long").alias("away_team_id"),
    )
    counts = estimates.approx_distinct_counts(silver)
    # Hash aggregates of fixed-width buffers would keep all sketches in memory.
    assert "partial_approx_count_distinct" not in counts._jdf.queryExecution().executedPlan().toString()
    found = {r["league"]: (r["fixtures"], r["teams"]) for r in counts.collect()}
    assert len(found) == 3001 and found[3000] == (1, 1)
    assert abs(found[1][0] - 3000) <= 150 and found[1][1] == 20
