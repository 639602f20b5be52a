"""The whole quality check over silver and features in one report."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake import session
from pitchlake.operators.quality import qa_features_report, qa_silver_report, required_columns
from pitchlake.operators.snapshots import at_latest
from pitchlake.plans.jobs import PARTITION, Lake, path_exists, stored_features
from pitchlake.schemas import SCOPE, SILVER_FIELDS
from pitchlake.sources import lake

REPORT = [*SCOPE, "layer", "metric", "subject", "value", "text"]


def as_text(name: str, kind: str) -> Column:
    if kind == "timestamp":
        return F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.col(name).cast("string")


def sample_cells(silver: DataFrame, n: int = 3) -> DataFrame:
    """Each scope's first ``n`` current rows by fixture id, one report row for each of their values."""
    current = at_latest(silver)
    fields = [(name, kind) for name, kind in SILVER_FIELDS if name in current.columns]
    by_id = [F.col("fixture_id").asc_nulls_last()] if "fixture_id" in current.columns else [F.lit(1)]
    numbered = current.withColumn("_n", F.row_number().over(Window.partitionBy(*SCOPE).orderBy(*by_id)))
    cells = F.array(*(F.struct(F.lit(name).alias("subject"), as_text(name, kind).alias("text")) for name, kind in fields))
    return numbered.where(F.col("_n") <= n).select(
        *SCOPE, F.concat(F.lit("sample_"), F.col("_n").cast("string")).alias("metric"), F.inline(cells)
    )


def quality_report(silver: DataFrame, features: DataFrame | None) -> DataFrame:
    """Every scope's silver statistics, sample rows and, where it has any, feature statistics.

    A required column that is missing has no statistics and no sample values.
    """
    no_value, no_text = F.lit(None).cast("double").alias("value"), F.lit(None).cast("string").alias("text")
    report = qa_silver_report(silver).select("*", F.lit("silver").alias("layer"), no_text).select(*REPORT)
    samples = sample_cells(silver).select("*", F.lit("silver").alias("layer"), no_value)
    report = report.unionByName(samples.select(*REPORT))
    if features is None:
        return report
    return report.unionByName(
        qa_features_report(features).select("*", F.lit("features").alias("layer"), no_text).select(*REPORT)
    )


class QualityRun(NamedTuple):
    """What a quality run shows: its report, the required columns, and the checks stored beside the features."""

    report: DataFrame
    required: DataFrame
    checks: DataFrame | None


def run_quality(spark: SparkSession, silver: DataFrame, lk: Lake) -> QualityRun:
    """Check ``silver`` and the newest stored features; write the report by scope.

    Neither missing columns nor missing features or checks stop the run.
    """
    session.prepare(spark)
    features = lake.latest_stored(stored_features(spark, lk)) if path_exists(spark, lk.features) else None
    lake.overwrite_partitions(quality_report(silver, features), lk.qa_run, keys=SCOPE)
    checks = None
    if features is not None and path_exists(spark, lk.checks):
        newest = features.select(*PARTITION).distinct()
        checks = lake.read_json_store(spark, lk.checks, lake.CHECKS_SCHEMA).join(newest, PARTITION, "left_semi")
    return QualityRun(spark.read.parquet(lk.qa_run).select(*REPORT), required_columns(silver), checks)
