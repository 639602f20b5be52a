"""From bronze snapshots to typed, unique silver fixtures.

Scope and date come from the object's partition columns, never from the
payload.  The newest date holding a data file is resolved per scope with a
grouped aggregate over object metadata only (the document bytes are not
read for it), then only that date's documents are decoded.  Items are kept
last-wins per fixture id ordered by (path, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake import session
from pitchlake.operators.dedup import keep_last
from pitchlake.operators.snapshots import select_partitions
from pitchlake.sources import bronze as B
from pitchlake.schemas import SCOPE, SILVER_COLUMNS, SILVER_TABLE_COLUMNS

PARTITION = SCOPE + ["dt"]


def latest_bronze_dates(objects: DataFrame) -> DataFrame:
    """(league, season, dt) of each scope's newest date holding a '.json' object."""
    return B.data_objects(objects.select("path", *PARTITION)).groupBy(*SCOPE).agg(F.max("dt").alias("dt"))


def latest_bronze_partition(objects: DataFrame) -> DataFrame:
    files = B.data_objects(objects.select("path", "size_bytes", *PARTITION))
    per_date = files.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes")
    )
    return per_date.groupBy(*SCOPE).agg(
        F.max("dt").alias("dt"),
        F.max_by("files", "dt").alias("files"),
        F.max_by("bytes", "dt").cast("bigint").alias("bytes"),
    )


def objects_at(objects: DataFrame, partitions: DataFrame) -> DataFrame:
    """Objects of the given (league, season, dt) partitions only.

    The wanted partitions are resolved first (see
    :func:`pitchlake.operators.snapshots.select_partitions`), so document
    bytes of other dates are never read from a partitioned store.
    """
    return select_partitions(objects, partitions)


def dedup_items(items: DataFrame) -> DataFrame:
    """Last item per (league, season, dt, fixture_id) by (path, position)."""
    return keep_last(items, PARTITION + ["fixture_id"], ["path", "pos"])


def silver_rows(items: DataFrame) -> DataFrame:
    return dedup_items(items).select(*SILVER_TABLE_COLUMNS)


def build_silver(objects: DataFrame) -> DataFrame:
    """Typed fixtures of each scope's newest bronze date, one row per fixture id."""
    chosen = objects_at(objects, latest_bronze_dates(objects))
    return silver_rows(B.items(chosen))


def build_silver_backfill(objects: DataFrame) -> DataFrame:
    """Typed fixtures of every bronze date of every scope, deduplicated per date."""
    return silver_rows(B.items(objects))


def empty_partitions(docs: DataFrame, partitions: DataFrame) -> DataFrame:
    """``partitions`` in which the decoded documents ``docs`` have no item, with the reason."""
    per = docs.groupBy(*PARTITION).agg(
        F.sum(F.coalesce("items", F.lit(0))).alias("_items"),
        F.count(F.when(F.col("status") != "ok", 1)).alias("_bad"),
    )
    joined = partitions.select(*PARTITION).distinct().join(per, PARTITION, "left")
    reason = (
        F.when(F.col("_items").isNull(), "no_data_file")
        .when(F.col("_bad") > 0, "no_items_quarantined")
        .otherwise("no_items")
    )
    return joined.where(F.coalesce(F.col("_items"), F.lit(0)) == 0).select(*PARTITION, reason.alias("reason"))


def skipped_scopes(objects: DataFrame) -> DataFrame:
    """Scopes whose newest data date yields no fixture item."""
    newest = latest_bronze_dates(objects)
    return empty_partitions(B.decode_documents(objects_at(objects, newest)), newest)


def bronze_partition_inventory(objects: DataFrame) -> DataFrame:
    is_file = B.is_data_file(F.col("path"))
    meta = objects.select("path", "size_bytes", "modification_time", *PARTITION)
    base = meta.groupBy(*PARTITION).agg(
        F.count(F.when(is_file, 1)).alias("files"),
        F.count(F.when(~is_file, 1)).alias("markers"),
        F.coalesce(F.sum(F.when(is_file, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.min(F.when(is_file, F.col("modification_time"))).alias("first_at"),
        F.max(F.when(is_file, F.col("modification_time"))).alias("last_at"),
    )
    # A document without items, quarantined ones included, is one row without a position.
    rows = B.decode_documents(objects).select(
        "path", *PARTITION, "status", F.posexplode_outer("item_array").alias("pos", "item")
    )
    found = B.typed_items(rows, [*PARTITION, "status", "pos"]).groupBy(*PARTITION).agg(
        F.count(F.when(F.col("status") != "ok", 1)).alias("quarantined"),
        F.count("pos").alias("items"),
        F.countDistinct("fixture_id").alias("distinct_ids"),
    )
    out = base.join(found, PARTITION, "left")
    return out.select(
        *PARTITION,
        "files",
        "markers",
        "bytes",
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
        "first_at",
        "last_at",
    )


def duplicate_items_report(objects: DataFrame) -> DataFrame:
    """Fixture ids served more than once within one bronze date, and whether copies differ."""
    it = B.items(objects)
    digest = F.struct(*[F.col(c) for c in SILVER_COLUMNS])
    grouped = it.groupBy(*PARTITION, "fixture_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("path").alias("files"),
        F.count_distinct(digest).alias("_versions_nonnull"),
    )
    return grouped.where(F.col("copies") > 1).select(
        *PARTITION, "fixture_id", "copies", "files", F.col("_versions_nonnull").cast("bigint").alias("versions")
    )


def merge_into_store(store: DataFrame, rebuilt: DataFrame, written: DataFrame) -> DataFrame:
    """The store after replacing exactly the partitions in ``written`` with ``rebuilt`` rows."""
    kept = store.join(written.select(*PARTITION).distinct(), PARTITION, "left_anti")
    return kept.select(*SILVER_TABLE_COLUMNS).unionByName(rebuilt.select(*SILVER_TABLE_COLUMNS))


def refresh_silver_store(store: DataFrame, objects: DataFrame) -> DataFrame:
    """The silver store after one silver build: rebuilt partitions replaced, others untouched.

    The build replaces a partition only where it produces rows (dynamic
    partition overwrite); a scope whose newest date yields nothing is
    reported as skipped and its stored partitions stay as they are.
    """
    rebuilt = session.materialize(build_silver(objects))
    return merge_into_store(store, rebuilt, rebuilt.select(*PARTITION))
