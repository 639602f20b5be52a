"""Keep-last deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The last row per ``key`` by ``order``, taken whole (its nulls included).

    Null keys form one group, as in a grouped aggregate.  ``row_number() = 1``
    lets Spark insert a partial per-partition group limit before the shuffle,
    so duplicate copies are dropped map-side.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
