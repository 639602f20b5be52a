"""Reproducible sampling and time-based splits of fixture rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.schemas import SCOPE


def stratified_sample(
    rows: DataFrame, fraction: float = 0.1, seed: int = 42, key: str = "fixture_id", buckets: int = 1024
) -> DataFrame:
    """Exactly max(1, round-half-up(n * fraction)) rows of each scope, chosen at random.

    Each row gets a pseudo-random 64-bit hash of the seed and its key, so the
    same seed and input always pick the same rows, whatever the partitioning.
    Rows are ranked by that hash within (scope, hash bucket); a bucket's
    offset is the count of rows in the scope's lower buckets, taken from a
    small per-bucket count table.  A large scope is thus ranked by many tasks
    instead of one, and the sample is still exactly the quota.
    """
    rows = rows.where(F.col(key).isNotNull())
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in SCOPE + ["dt", key] if c in rows.columns])
    # Buckets are contiguous ranges of the hash, so bucket order is hash order.
    bucket = F.floor((h.cast("double") + F.lit(2.0**63)) / F.lit(2.0**64 / buckets)).cast("int")
    tagged = rows.withColumn("_h", h).withColumn("_b", bucket)
    counts = tagged.groupBy(*SCOPE, "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_scope = Window.partitionBy(*SCOPE)
    offsets = counts.select(
        *SCOPE,
        "_b",
        (F.sum("_c").over(per_scope.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_c").over(per_scope).alias("_n"),
    ).select(
        *SCOPE,
        "_b",
        F.coalesce("_off", F.lit(0)).alias("_off"),
        F.greatest(F.lit(1), F.floor(F.col("_n") * F.lit(fraction) + F.lit(0.5))).cast("bigint").alias("_quota"),
    )
    w = Window.partitionBy(*SCOPE, "_b").orderBy("_h", key)
    ranked = tagged.join(offsets.where(F.col("_off") < F.col("_quota")), SCOPE + ["_b"]).withColumn(
        "_r", F.col("_off") + F.row_number().over(w)
    )
    return ranked.where(F.col("_r") <= F.col("_quota")).drop("_r", "_quota", "_off", "_h", "_b")


DEFAULT_CUTOFF = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)


def time_split(features: DataFrame, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """'train' before the cutoff kickoff, 'test' from it on, 'excluded' when unknown."""
    cut = F.lit(cutoff.astimezone(_dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").cast("timestamp")
    split = (
        F.when(F.col("fixture_ts_utc").isNull(), "excluded")
        .when(F.col("fixture_ts_utc") < cut, "train")
        .otherwise("test")
    )
    return features.withColumn("split", split)


def feature_time_split(features: DataFrame, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return time_split(features, cutoff).select(*SCOPE, "fixture_id", "fixture_ts_utc", "split")
