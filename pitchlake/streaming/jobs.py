"""Streaming jobs: landing, silver upkeep, fixture upserts and fetch health.

Each job reads its input table as a file stream, processes micro-batches with
``foreachBatch`` using the same DataFrame code as the batch jobs, and keeps
its progress in a checkpoint under the work root.  Results are kept as
append-only batch logs (see :mod:`pitchlake.streaming.sources`) and read
back as one table; every function returns that table once the input
available now has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake import session
from pitchlake.plans import landing
from pitchlake.plans.silver import PARTITION, silver_rows
from pitchlake.schemas import (
    API_RESPONSES_SCHEMA,
    BRONZE_OBJECTS_SCHEMA,
    SCOPE,
    SILVER_COLUMNS,
    SILVER_FIELDS,
    SILVER_TABLE_COLUMNS,
)
from pitchlake.sources import bronze as B
from pitchlake.sources import lake
from pitchlake.streaming.sources import read_log, run_to_end, table_stream, write_batch


def _start(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append", trigger: dict | None = None):
    """Start ``fn`` on each micro-batch; by default process what is available now and stop.

    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``
    (for example ``{"processingTime": "1 minute"}``) for a long-running job.
    """
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(fn)
        .start()
    )


# Landing -------------------------------------------------------------------------

def land_stream(
    spark: SparkSession,
    root: str,
    work: str,
    max_files: int | None = None,
    trigger: dict | None = None,
):
    """Start landing api_responses as they arrive; returns the streaming query.

    Each batch adds its documents to the bronze store ``<work>/bronze``,
    partitioned by league, season, dt and batch.  A replayed batch replaces
    its own partitions, so every response is stored once however the stream
    is cut into batches, two of one scope in the same second included, and
    nothing stored is read again.  The batch's landable responses are
    recorded in the landed log and the others, with their reason, in the
    rejects log; both are rewritten identically when a batch is replayed.
    """
    src = table_stream(spark, root, "api_responses", API_RESPONSES_SCHEMA, max_files)
    landed_path, rejects_path = f"{work}/landed", f"{work}/rejected"

    def batch(df: DataFrame, batch_id: int) -> None:
        docs = landing.land_documents(df)
        objects = landing.as_objects(docs, F.col("fetched_at")).withColumn("batch_id", F.lit(batch_id))
        lake.overwrite_partitions(objects, f"{work}/bronze", keys=[*PARTITION, "batch_id"])
        write_batch(docs.select(*landing.LANDED_COLUMNS), landed_path, batch_id)
        write_batch(landing.not_landed(df), rejects_path, batch_id)

    return _start(src, batch, f"{work}/checkpoint", trigger=trigger)


def stream_land_bronze(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    work = session.fresh_dir(spark, "stream-land")
    run_to_end(land_stream(spark, root, work))
    return spark.read.parquet(f"{work}/landed").select(*landing.LANDED_COLUMNS)


# Fixture upserts -------------------------------------------------------------------

def upsert_stream(
    spark: SparkSession,
    root: str,
    work: str,
    max_files: int | None = None,
    compact_every: int | None = 20,
    trigger: dict | None = None,
):
    """Keep one current row per fixture while bronze objects arrive.

    A streaming aggregation holds, per (league, season, fixture_id), the item
    with the greatest (dt, path, position) and the number of items seen; its
    state lives in the checkpoint.  Each batch's changed keys are appended to
    the update log; the current table is the newest update of each key.
    """
    schema = BRONZE_OBJECTS_SCHEMA
    src = table_stream(spark, root, "bronze_objects", schema, max_files)
    items = B.items(src).where(F.col("fixture_id").isNotNull())
    fields = [c for c in SILVER_COLUMNS if c != "fixture_id"]
    order = F.struct("dt", "path", "pos")
    state = items.groupBy(*SCOPE, "fixture_id").agg(
        F.max_by(F.struct("dt", *fields, "path"), order).alias("r"),
        F.count(F.lit(1)).alias("seen"),
    )
    updates_path = f"{work}/updates"

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, updates_path, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_updates(spark, updates_path, batch_id)

    return _start(state, batch, f"{work}/checkpoint", output_mode="update", trigger=trigger)


def compact_updates(spark: SparkSession, updates_path: str, batch_id: int) -> None:
    """Fold every logged update up to ``batch_id`` into one snapshot of current rows.

    The snapshot is written as ``compacted=<batch_id>`` beside the log, and
    readers take the newest snapshot plus the updates logged after it, so a
    read no longer scans the whole history.  Only snapshots of earlier
    batches are read, so a replayed batch writes the same rows again.
    """
    root = updates_path.rsplit("/", 1)[0]
    snap = _latest_snapshot(spark, root, before=batch_id)
    log = spark.read.parquet(updates_path).where(F.col("batch_id") <= batch_id)
    if snap is not None:
        snap_id, snap_path = snap
        log = log.where(F.col("batch_id") > snap_id).unionByName(spark.read.parquet(snap_path))
    latest = log.groupBy(*SCOPE, "fixture_id").agg(F.max_by(F.struct("r", "seen", "batch_id"), "batch_id").alias("u"))
    latest.select(*SCOPE, "fixture_id", "u.r", "u.seen", "u.batch_id").write.mode("overwrite").parquet(
        f"{root}/compacted={batch_id}"
    )


def _latest_snapshot(spark: SparkSession, root: str, prefix: str = "compacted=", before: int | None = None):
    """The newest complete snapshot's batch and path, of batches ``before`` one if given; None without any."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    ids = [i for i in ids if before is None or i < before]
    if not ids:
        return None
    top = max(ids)
    return top, f"{root}/{prefix}{top}"


def read_current_updates(spark: SparkSession, work: str) -> DataFrame:
    """The newest compacted snapshot plus the updates logged after it."""
    log = spark.read.parquet(f"{work}/updates")
    snap = _latest_snapshot(spark, work)
    if snap is None:
        return log
    snap_id, snap_path = snap
    return log.where(F.col("batch_id") > snap_id).unionByName(spark.read.parquet(snap_path))


def current_from_updates(updates: DataFrame) -> DataFrame:
    fields = [c for c in SILVER_COLUMNS if c != "fixture_id"]
    latest = updates.groupBy(*SCOPE, "fixture_id").agg(
        F.max_by(F.struct("r", "seen"), "batch_id").alias("u")
    )
    return latest.select(
        *SCOPE,
        F.col("u.r.dt").alias("dt"),
        "fixture_id",
        *[F.col(f"u.r.{c}").alias(c) for c in fields],
        F.col("u.seen").cast("bigint").alias("seen"),
        F.col("u.r.path").alias("last_path"),
    ).select(*SILVER_TABLE_COLUMNS, "seen", "last_path")


def stream_fixture_upserts(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    work = session.fresh_dir(spark, "stream-upserts")
    run_to_end(upsert_stream(spark, root, work))
    return current_from_updates(read_current_updates(spark, work))


# Silver upkeep -----------------------------------------------------------------------

SCOPE_LOG_SCHEMA = "league int, season int, dt date"


def silver_stream(
    spark: SparkSession,
    root: str,
    work: str,
    silver_store: str,
    max_files: int | None = None,
    compact_every: int | None = 20,
    trigger: dict | None = None,
):
    """Keep silver current while bronze objects arrive.

    Per batch: the newest data date per scope among the batch's '.json'
    objects is logged; items of dates at least as new as the scope's current
    date are logged with their path and position (older ones can never win
    again).  Scopes whose current date the batch reaches are rebuilt from the
    logged items of that date and written to the silver store, replacing
    that partition; malformed documents go to the quarantine log.
    """
    schema = BRONZE_OBJECTS_SCHEMA
    src = table_stream(spark, root, "bronze_objects", schema, max_files)
    scopes_path, items_path, quarantine_path = f"{work}/scopes", f"{work}/items", f"{work}/quarantine"

    def batch(df: DataFrame, batch_id: int) -> None:
        before = read_log(spark, scopes_path, SCOPE_LOG_SCHEMA).where(F.col("batch_id") < batch_id)
        current = before.groupBy(*SCOPE).agg(F.max("dt").alias("_cur"))
        files = B.data_objects(df.select("path", *PARTITION))
        batch_dates = files.groupBy(*SCOPE).agg(F.max("dt").alias("dt"))
        write_batch(batch_dates, scopes_path, batch_id)
        write_batch(B.quarantine(df), quarantine_path, batch_id)
        its = B.items(df).join(current, SCOPE, "left").where(
            F.col("_cur").isNull() | (F.col("dt") >= F.col("_cur"))
        )
        write_batch(its.drop("_cur", "modification_time"), items_path, batch_id)
        touched = batch_dates.join(current, SCOPE, "left").where(
            F.col("_cur").isNull() | (F.col("dt") >= F.col("_cur"))
        ).select(*PARTITION)
        items = current_items(spark, work, before=batch_id)
        lake.write_silver(silver_rows(items.join(touched, PARTITION, "left_semi")), silver_store)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            # Items of superseded dates can never win again; keep only the
            # current dates' items so later batches read a bounded log.
            items.write.mode("overwrite").parquet(f"{work}/items_compacted={batch_id}")

    return _start(src, batch, f"{work}/checkpoint", trigger=trigger)


ITEM_LOG_SCHEMA = "path string, league int, season int, dt date, pos bigint, " + ", ".join(
    f"{n} {t}" for n, t in SILVER_FIELDS
)


def current_items(spark: SparkSession, work: str, before: int | None = None) -> DataFrame:
    """Logged items at each scope's current date: newest compaction plus later batches.

    A batch that may write a compaction itself reads only those ``before`` it.
    """
    scopes = spark.read.parquet(f"{work}/scopes").groupBy(*SCOPE).agg(F.max("dt").alias("dt"))
    items = read_log(spark, f"{work}/items", ITEM_LOG_SCHEMA)
    snap = _latest_snapshot(spark, work, "items_compacted=", before)
    if snap is not None:
        snap_id, snap_path = snap
        items = items.where(F.col("batch_id") > snap_id).drop("batch_id").unionByName(
            spark.read.parquet(snap_path).drop("batch_id")
        )
    else:
        items = items.drop("batch_id")
    return items.join(scopes, PARTITION, "left_semi")


def current_silver(spark: SparkSession, work: str) -> DataFrame:
    """Silver as of the batches logged so far: each scope's newest date, last item per id."""
    return silver_rows(current_items(spark, work))


def stream_build_silver(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    work = session.fresh_dir(spark, "stream-silver")
    run_to_end(silver_stream(spark, root, work, f"{work}/silver"))
    return current_silver(spark, work)


# Fetch health --------------------------------------------------------------------------

HEALTH_STATE_SCHEMA = "max_fetched_at timestamp"


def prior_max(df: DataFrame, carried: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Each row with the greatest fetched_at among rows of smaller response_id.

    Distributed prefix maximum: rows are grouped in blocks of consecutive
    response ids; a small table of per-block maxima gives each block the
    maximum of all earlier blocks, and a window inside the block (ordered
    by id) adds the running maximum of earlier rows of the same block.
    ``carried`` holds the maximum of earlier micro-batches.
    """
    blk = F.floor(F.col("response_id") / F.lit(block))
    rows = df.withColumn("_blk", blk)
    per_block = rows.groupBy("_blk").agg(F.max("fetched_at").alias("_bmax"))
    earlier = per_block.select(
        "_blk",
        F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    w = Window.partitionBy("_blk").orderBy("response_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_inside", F.max("fetched_at").over(w))
    # The carried maximum is a single value; it is added as a literal.
    carried_max = carried.agg(F.max("max_fetched_at")).first()[0]
    prior = inside.join(earlier, "_blk").withColumn("_carried", F.lit(carried_max).cast("timestamp"))
    return prior.withColumn(
        "prior_max", F.greatest("_inside", "_before", "_carried")
    ).drop("_blk", "_inside", "_before", "_carried")


def health_stream(
    spark: SparkSession,
    root: str,
    work: str,
    max_files: int | None = None,
    late_after_hours: int = 1,
    trigger: dict | None = None,
):
    schema = API_RESPONSES_SCHEMA
    src = table_stream(spark, root, "api_responses", schema, max_files)
    counts_path, late_path, state_path = f"{work}/counts", f"{work}/late", f"{work}/state"

    def batch(df: DataFrame, batch_id: int) -> None:
        carried = read_log(spark, state_path, HEALTH_STATE_SCHEMA).where(F.col("batch_id") < batch_id)
        rows = prior_max(df.select("response_id", "fetched_at", "http_status"), carried.select("max_fetched_at"))
        late = F.col("fetched_at") < F.col("prior_max") - F.expr(f"INTERVAL {late_after_hours} HOURS")
        flagged = rows.withColumn("_late", F.coalesce(late, F.lit(False)))
        write_batch(
            flagged.where("_late").select("response_id", "fetched_at", "prior_max"), late_path, batch_id
        )
        counted = flagged.where(~F.col("_late")).groupBy(
            F.date_trunc("hour", "fetched_at").alias("window_start"), "http_status"
        ).agg(F.count(F.lit(1)).alias("responses"))
        write_batch(counted, counts_path, batch_id)
        write_batch(df.agg(F.max("fetched_at").alias("max_fetched_at")), state_path, batch_id)

    return _start(src, batch, f"{work}/checkpoint", trigger=trigger)


def stream_fetch_health(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    work = session.fresh_dir(spark, "stream-health")
    run_to_end(health_stream(spark, root, work))
    counts = spark.read.parquet(f"{work}/counts")
    return counts.groupBy("window_start", "http_status").agg(F.sum("responses").cast("bigint").alias("responses"))
