"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage before a result feeds several branches; every executor
    can read the files, so losing one costs nothing.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node reachable.  Alternating star
    contractions: each node's larger neighbours are relinked to its smallest
    one, then each node and its smaller neighbours to the smallest of them,
    until nothing moves.  The rounds grow with the logarithm of the longest
    path, and all steps are minima and joins by node.
    """
    stars = saved(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(),
        "components",
    )
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                stars.select("v", "v").distinct()
            )
        state = now
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = (
            both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        )
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = saved(small.union(lowest.select("u", "low")).distinct(), "components")
