"""Streaming reads of stored tables and the per-batch output log.

A table is a folder of Parquet files, ``<name>.parquet`` or ``<name>``, or one
``<name>.parquet`` file; new files are picked up in modification-time order.
Batch output is written under ``batch_id=<n>`` with dynamic partition
overwrite, so a micro-batch that is replayed after a failure replaces its own
earlier attempt instead of adding to it: together with the checkpointed source
offsets this makes every job exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _kind(spark: SparkSession, path: str) -> str | None:
    """Whether ``path`` is a ``file`` or a ``folder``; None where nothing is."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    return "file" if fs.getFileStatus(p).isFile() else "folder"


def table_stream(
    spark: SparkSession, root: str, name: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """``<root>/<name>.parquet`` (a file or a folder) or else ``<root>/<name>`` (a folder) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stored = f"{root.rstrip('/')}/{name}.parquet"
    kind = _kind(spark, stored)
    if kind == "file":
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(stored if kind == "folder" else f"{root.rstrip('/')}/{name}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<n>``, replacing a replayed attempt.

    Only that batch's folder is replaced, so the log root can be read in the
    same batch (to skip what earlier batches already wrote).
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches written so far; an empty frame of ``schema`` before the first."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return spark.read.parquet(path)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))
