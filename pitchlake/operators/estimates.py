"""Sketch-based estimates with stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.schemas import SCOPE


def approx_distinct_counts(silver: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct fixtures and teams per league, estimated with HyperLogLog sketches.

    Sketches are merged map-side, so the shuffle carries one small sketch per
    league and partition.  A sketch starts as a list of the few ids it has
    seen, and with many leagues a task sorts its rows and holds one league's
    sketches at a time, so its memory doesn't grow with the number of leagues.
    Small counts must be exact:
    ids of leagues whose estimate could be under ``exact_below`` (allowing
    four standard errors) are counted exactly by a distinct aggregate over
    those leagues only.
    """
    sides = silver.select(
        "league",
        "fixture_id",
        F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"),
    )
    # A sketch of 2^k registers has a relative error of 1.04 / sqrt(2^k).
    k = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    est = sides.groupBy("league").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("fixture_id", k)).alias("fixtures_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("team_id", k)).alias("teams_est"),
    )
    limit = int(exact_below / (1 - 4 * rsd)) + 1
    small = est.where((F.col("fixtures_est") <= limit) | (F.col("teams_est") <= limit)).select("league")
    exact_fx = (
        silver.join(small, "league", "left_semi")
        .where(F.col("fixture_id").isNotNull())
        .select("league", "fixture_id").distinct()
        .groupBy("league").agg(F.count(F.lit(1)).alias("fixtures_exact"))
    )
    exact_tm = (
        sides.join(small, "league", "left_semi")
        .where(F.col("team_id").isNotNull())
        .select("league", "team_id").distinct()
        .groupBy("league").agg(F.count(F.lit(1)).alias("teams_exact"))
    )
    out = est.join(exact_fx, "league", "left").join(exact_tm, "league", "left")
    pick_f = F.when(F.col("fixtures_est") <= limit, F.coalesce("fixtures_exact", F.lit(0))).otherwise(F.col("fixtures_est"))
    pick_t = F.when(F.col("teams_est") <= limit, F.coalesce("teams_exact", F.lit(0))).otherwise(F.col("teams_est"))
    return out.select("league", pick_f.cast("bigint").alias("fixtures"), pick_t.cast("bigint").alias("teams"))


def approx_goal_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of total goals per scope from a mergeable quantile sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per scope whose
    rank error is at most 1/accuracy of n, well within 1 percent, and merges
    partial summaries map-side.  Every returned value is an observed total.
    """
    v = silver.where(F.col("goals_home").isNotNull() & F.col("goals_away").isNotNull()).select(
        *SCOPE, (F.col("goals_home") + F.col("goals_away")).alias("v")
    )
    agg = v.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select(
        *SCOPE,
        "n",
        F.col("q")[0].cast("bigint").alias("q25"),
        F.col("q")[1].cast("bigint").alias("q50"),
        F.col("q")[2].cast("bigint").alias("q75"),
    )
