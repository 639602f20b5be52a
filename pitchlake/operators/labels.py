"""Outcome labels of finished fixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.columns import label_1x2, label_over25
from pitchlake.schemas import SCOPE


def with_labels(fixtures: DataFrame) -> DataFrame:
    return fixtures.withColumns(
        {
            "label_1x2": label_1x2(F.col("goals_home"), F.col("goals_away")),
            "label_ou25": label_over25(F.col("goals_home"), F.col("goals_away")),
        }
    )


def match_labels(fixtures: DataFrame) -> DataFrame:
    return with_labels(fixtures).select(
        *SCOPE, "fixture_id", "goals_home", "goals_away", "label_1x2", "label_ou25"
    )
