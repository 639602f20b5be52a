"""Publishes only those silver snapshots that pass the quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake import session
from pitchlake.operators.quality import validation_rules
from pitchlake.operators.snapshots import latest_dates, select_partitions
from pitchlake.plans.jobs import PARTITION, Lake
from pitchlake.schemas import SILVER_TABLE_COLUMNS
from pitchlake.sources import lake

#: The largest percentage of a snapshot's rows that may break one rule.
TOLERATED_PERCENT = 1


def snapshot_violations(silver: DataFrame) -> DataFrame:
    """``(league, season, dt, rows, rule, violations)`` for every stored snapshot and rule."""
    rules = validation_rules()
    counts = silver.groupBy(*PARTITION).agg(F.count("*").alias("rows"), *(F.count_if(c).alias(n) for n, c in rules))
    pairs = F.array(*(F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n, _ in rules))
    return counts.select(*PARTITION, "rows", F.inline(pairs))


def broken(percent: float = TOLERATED_PERCENT) -> Column:
    """Whether a snapshot's rule has more than ``percent`` violations in a hundred rows."""
    return F.col("violations") * 100 > F.col("rows") * percent


def passing_rows(silver: DataFrame, violations: DataFrame) -> DataFrame:
    """Each scope's rows at its newest date without a broken rule."""
    passed = violations.groupBy(*PARTITION).agg(F.count_if(broken()).alias("broken")).where("broken = 0")
    return select_partitions(silver, latest_dates(passed)).select(*SILVER_TABLE_COLUMNS)


def publish_checked_silver(silver: DataFrame) -> DataFrame:
    """Each scope's newest snapshot of which no rule is broken by more than ``TOLERATED_PERCENT`` of the rows.

    The rows are published as they are.  A scope without such a snapshot has none.
    """
    return passing_rows(silver, session.materialize(snapshot_violations(silver)))


def run_publish_silver(spark: SparkSession, silver: DataFrame, lk: Lake) -> DataFrame:
    """Replace the published table, and report every rejected snapshot's broken rules.

    ``silver`` is the whole store: scopes and dates that are no longer
    published leave the table.
    """
    session.prepare(spark)
    violations = session.materialize(snapshot_violations(silver))
    rows = passing_rows(silver, violations)
    lake.replace_table(rows, lk.published, PARTITION)
    lake.replace_table(violations.where(broken()), lk.rejected_snapshots, PARTITION)
    return lake.read_store(spark, lk.published, rows.schema)
