"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes.

    Timestamps are interpreted in UTC (snapshot dates and zone-less kickoff
    copies depend on it), repeated JSON keys keep their last value, and
    adaptive execution stays on so that small
    per-scope aggregates are broadcast only after their real size is known,
    and skewed join partitions (a hot league) are split at run time.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # JSON objects with a repeated key are still JSON; the last value wins,
    # as in common JSON readers, instead of the document being rejected.
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark has no timestamps in nanoseconds; files that hold them are read as
    # integers, and whoever reads such a column converts it.
    conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the cluster's ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only a local session
    without the setting gets a fresh private folder, registered with the
    Spark context as its checkpoint directory so later calls see the same
    value (the setting itself cannot change once the context runs).
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="pitchlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the work root for one run's output, removed when the application ends."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one derived table feeds several branches of a plan (each
    branch would otherwise recompute it from the raw inputs); the data is
    written to ``spark.checkpoint.dir``, so it survives the loss of executors.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
