"""Team-perspective rows of finished fixtures and their match order.

A finished fixture gives two rows, one per side, produced in a single scan
with ``inline`` over a two-element array (a union would scan twice).  Every
history window is partitioned by (league, season, team_id): one team's season
is a few dozen rows, so partitions stay small even in the busiest league, and
all windows over the same order share a single exchange and sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.columns import result_sign
from pitchlake.operators.snapshots import at_latest
from pitchlake.schemas import SCOPE, SILVER_TABLE_COLUMNS

FINISHED = "FT"
TEAM = SCOPE + ["team_id"]


def finished_fixtures(silver: DataFrame, status: str = FINISHED) -> DataFrame:
    """Current silver rows that count as finished: status exactly 'FT'."""
    return at_latest(silver).where(F.col("status_short") == status).select(*SILVER_TABLE_COLUMNS)


def team_match_rows(fixtures: DataFrame) -> DataFrame:
    """Two rows per fixture: the home side's view and the away side's view."""
    sides = F.array(
        F.struct(
            F.lit(True).alias("is_home"),
            F.col("home_team_id").alias("team_id"),
            F.col("away_team_id").alias("opp_id"),
            F.col("goals_home").alias("gf"),
            F.col("goals_away").alias("ga"),
        ),
        F.struct(
            F.lit(False).alias("is_home"),
            F.col("away_team_id").alias("team_id"),
            F.col("home_team_id").alias("opp_id"),
            F.col("goals_away").alias("gf"),
            F.col("goals_home").alias("ga"),
        ),
    )
    rows = fixtures.select(*SCOPE, "fixture_id", "fixture_ts_utc", F.inline(sides))
    return rows.select(
        *SCOPE,
        "fixture_id",
        "is_home",
        "fixture_ts_utc",
        "team_id",
        "opp_id",
        "gf",
        "ga",
        result_sign(F.col("gf"), F.col("ga")).alias("win_int"),
    )


def team_rows(fixtures: DataFrame) -> DataFrame:
    """Team rows that enter a history: a known team and both goals present."""
    return team_match_rows(fixtures).where(
        F.col("team_id").isNotNull() & F.col("gf").isNotNull() & F.col("ga").isNotNull()
    )


def timeline_order() -> list[Column]:
    """Kickoff (unknown last), then the home row first, then fixture id (null last)."""
    return [
        F.col("fixture_ts_utc").asc_nulls_last(),
        F.col("is_home").desc(),
        F.col("fixture_id").asc_nulls_last(),
    ]


def timeline_window(partition: list[str] | None = None):
    return Window.partitionBy(*(partition or TEAM)).orderBy(*timeline_order())


def team_timeline(fixtures: DataFrame) -> DataFrame:
    """Each team row with its position and the previous match's goals and result."""
    w = timeline_window()
    rows = team_rows(fixtures)
    return rows.select(
        *TEAM,
        "fixture_id",
        "is_home",
        "fixture_ts_utc",
        F.row_number().over(w).cast("bigint").alias("match_no"),
        F.lag("gf").over(w).alias("prev_gf"),
        F.lag("ga").over(w).alias("prev_ga"),
        F.lag("win_int").over(w).alias("prev_win_int"),
    ).select(
        *SCOPE, "team_id", "fixture_id", "is_home", "fixture_ts_utc",
        "match_no", "prev_gf", "prev_ga", "prev_win_int",
    )
