"""Reading the stored tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored Parquet table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_fixtures")


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_objects")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def scope_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scope_requests")


def binary_files(spark: SparkSession, root: str) -> DataFrame:
    """An object-store bronze tree read as objects, shaped like ``bronze_objects``.

    Partition folders (league=/season=/dt=) become columns by discovery; the
    file listing gives path, modification time and length.  Marker objects
    (keys ending in '/') are not files and so never appear here.
    """
    from pyspark.sql import functions as F

    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(root)
    )
    return df.select(
        F.col("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length").alias("size_bytes"),
        F.col("content"),
        F.col("league").cast("int"),
        F.col("season").cast("int"),
        F.col("dt").cast("date"),
    )
