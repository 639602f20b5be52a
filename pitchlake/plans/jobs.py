"""Jobs that persist results to the lake.

A job computes its result once, writes it, and derives samples and reports
from what was written rather than recomputing the plan.  All layers are
partitioned by (league, season, dt); rewrites replace only the partitions a
run produces (dynamic partition overwrite), and bronze only ever grows.
Folders are passed in by the caller; jobs never remove anything.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchlake import session
from pitchlake.operators.quality import feature_checks
from pitchlake.operators.snapshots import current_fixtures, fixture_history, select_partitions, updated_history
from pitchlake.plans import features as feat
from pitchlake.plans import landing
from pitchlake.plans import silver as sil
from pitchlake.schemas import FEATURE_COLUMNS, SCOPE, SILVER_TABLE_COLUMNS
from pitchlake.sources import bronze as B
from pitchlake.sources import lake
from pitchlake.sources.lake import path_exists

PARTITION = SCOPE + ["dt"]


def first_rows(df: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` rows with the smallest fixture id per scope (null ids last).

    ``row_number() <= n`` with a literal n is planned with a partial group
    limit before the shuffle, so each task forwards at most n rows per scope.
    """
    w = Window.partitionBy(*SCOPE).orderBy(F.col("fixture_id").asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


LAYERS = frozenset(
    "bronze landing_log silver silver_samples quarantine skipped requested_silver unserved_requests "
    "current_fixtures fixture_history features features_samples features_quarantine features_empty checks "
    "qa_silver qa_features qa_required_columns qa_run unmigrated "
    "published rejected_snapshots training".split()
)


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake: one folder per layer and per report."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name not in LAYERS:
            raise AttributeError(name)
        return f"{self.root.rstrip('/')}/{name}"


def _read_written(spark: SparkSession, path: str, written: DataFrame) -> DataFrame:
    """Rows of ``path`` in exactly the partitions a run has just written."""
    return lake.read_store(spark, path).join(written.select(*PARTITION).distinct(), PARTITION, "left_semi")


def run_land_bronze(spark: SparkSession, responses: DataFrame, lk: Lake, run_time: _dt.datetime | None = None) -> DataFrame:
    """Append every not-yet-landed response to the bronze store; log the rest."""
    session.prepare(spark)
    docs = landing.land_documents(responses)
    stored = None
    if path_exists(spark, lk.bronze):
        # Only the partitions that the responses belong to can hold their paths.
        stored = select_partitions(lake.read_bronze_store(spark, lk.bronze), docs)
    if stored is not None:
        skipped = docs.join(stored.select("path"), "path", "left_semi")
        skipped.select("response_id", "path", F.lit("already_landed").alias("reason")).write.mode("append").parquet(lk.landing_log)
        docs = docs.join(stored.select("path"), "path", "left_anti")
    rejected = landing.not_landed(responses).withColumn("path", F.lit(None).cast("string"))
    if path_exists(spark, lk.landing_log):
        logged = spark.read.parquet(lk.landing_log).select("response_id", "reason")
        rejected = session.materialize(rejected.join(logged, ["response_id", "reason"], "left_anti"))
    rejected.select("response_id", "path", "reason").write.mode("append").parquet(lk.landing_log)
    when = F.lit(run_time) if run_time else F.current_timestamp()
    lake.append_bronze(landing.as_objects(docs, when), lk.bronze)
    return docs.select(*landing.LANDED_COLUMNS)


def run_build_silver(spark: SparkSession, objects: DataFrame, lk: Lake, sample_rows: int = 50) -> DataFrame:
    """Build silver from each scope's newest bronze date and write it.

    Writes the silver partitions it produces (others untouched), the
    quarantine list of undecodable documents, the skipped-scope report and a
    per-scope CSV sample of the first rows by fixture id.
    """
    session.prepare(spark)
    newest = session.materialize(sil.latest_bronze_dates(objects))
    docs = session.materialize(B.decode_documents(sil.objects_at(objects, newest)))
    rows = sil.silver_rows(B.document_items(docs))
    lake.write_silver(rows, lk.silver)
    _write_silver_reports(docs, newest, lk)
    written = select_partitions(stored_silver(spark, lk, rows.schema), newest)
    lake.write_csv_sample(first_rows(written.select(*SILVER_TABLE_COLUMNS), sample_rows), lk.silver_samples)
    return written


def replace_report(report: DataFrame, checked: DataFrame, path: str, keys: list[str] = SCOPE) -> None:
    """Store ``report`` in place of what was reported before on the scopes, or other ``keys``, of ``checked``."""
    spark = report.sparkSession
    if path_exists(spark, path):
        before = spark.read.schema(report.schema).parquet(path).join(checked, keys, "left_anti")
        report = session.materialize(report.unionByName(before))
    lake.replace_table(report, path, PARTITION)


def _write_silver_reports(docs: DataFrame, partitions: DataFrame, lk: Lake) -> None:
    """What of ``partitions`` is missing from silver."""
    replace_report(B.undecodable(docs), partitions, lk.quarantine)
    replace_report(sil.empty_partitions(docs, partitions), partitions, lk.skipped, keys=PARTITION)


def _still_filled(rows: DataFrame, emptied: str, keys: list[str]) -> DataFrame:
    """``rows`` without those that the report ``emptied`` says a later run has replaced by nothing.

    A run can only overwrite partitions that it has rows for.  Where it finds
    none, the older files stay, and this report takes them out of the store.
    """
    spark = rows.sparkSession
    if not path_exists(spark, emptied):
        return rows
    schema = ", ".join(f"{c} {'date' if c == 'dt' else 'int'}" for c in PARTITION)
    return rows.join(spark.read.schema(schema).parquet(emptied), keys, "left_anti")


def stored_silver(spark: SparkSession, lk: Lake, schema: StructType | None = None) -> DataFrame:
    """All silver partitions that still hold, on every date."""
    return _still_filled(lake.read_store(spark, lk.silver, schema), lk.skipped, PARTITION)


def stored_features(spark: SparkSession, lk: Lake, schema: StructType | None = None) -> DataFrame:
    """The stored features, on every run date, of scopes that had any in their last run."""
    return _still_filled(lake.read_store(spark, lk.features, schema), lk.features_empty, SCOPE)


def _report_empty_features(silver_scopes: DataFrame, features: DataFrame, lk: Lake, run_time: _dt.datetime) -> None:
    empty = lake.with_run_date(silver_scopes.select(*SCOPE).join(features, SCOPE, "left_anti"), run_time)
    replace_report(empty.withColumn("reason", F.lit("no_finished_fixture")), silver_scopes, lk.features_empty)


def run_build_silver_backfill(spark: SparkSession, objects: DataFrame, lk: Lake) -> DataFrame:
    """Build silver for every bronze date of every scope and write it, with the same reports."""
    session.prepare(spark)
    docs = session.materialize(B.decode_documents(objects))
    lake.write_silver(sil.silver_rows(B.document_items(docs)), lk.silver)
    files = B.data_objects(objects.select("path", *PARTITION)).select(*PARTITION).distinct()
    _write_silver_reports(docs, files, lk)
    return stored_silver(spark, lk)


def _store_features(features: DataFrame, scopes: DataFrame, lk: Lake, run_time: _dt.datetime) -> DataFrame:
    """Store ``features`` under the run date in place of what it holds of ``scopes``; returns the whole date."""
    spark, day = features.sparkSession, run_time.astimezone(_dt.timezone.utc).date()
    rows = lake.with_run_date(features, run_time)
    if path_exists(spark, lk.features):
        stored = lake.read_store(spark, lk.features, rows.schema).where(F.col("dt") == F.lit(day))
        others = stored.join(scopes.select(*SCOPE).distinct(), SCOPE, "left_anti")
        # The date's files are replaced, so its rows must be read before.
        rows = session.materialize(rows.unionByName(others))
    lake.write_date(rows, lk.features, day)
    return rows


def run_build_features(
    spark: SparkSession, silver: DataFrame, lk: Lake, run_time: _dt.datetime, sample_rows: int = 50
) -> DataFrame:
    """Build the feature table and write it under the UTC run date.

    A same-day rerun replaces its scopes' rows of that date, and scopes that
    have no finished fixture any more leave the features.  Each scope's source
    silver date is stored with its rows (``silver_dt``) so incremental runs
    can tell which scopes changed.  Beside the features: a CSV sample of each
    scope, the checks report as JSON, and the quarantine of finished
    fixtures without a score.  Features, samples and checks have one folder
    for each run date, whatever the number of scopes.
    """
    session.prepare(spark)
    source = silver.groupBy(*SCOPE).agg(F.max("dt").alias("silver_dt"))
    rows = feat.build_features(silver).join(source, SCOPE, "left")
    # Computed once into a few large files, from which the reports are made as well.
    built = session.materialize(rows)
    stamped, day = _store_features(built, source, lk, run_time), run_time.astimezone(_dt.timezone.utc).date()
    _report_empty_features(source, built, lk, run_time)
    sample = first_rows(stamped.drop("silver_dt"), sample_rows).select(*FEATURE_COLUMNS, "dt")
    lake.write_date(sample, lk.features_samples, day, fmt="csv", header="true", encoding="UTF-8")
    checks = lake.with_run_date(feature_checks(stamped), run_time)
    lake.write_date(checks, lk.checks, day, fmt="json", ignoreNullFields="false")
    replace_report(feat.feature_quarantine(silver), source, lk.features_quarantine)
    today = stored_features(spark, lk, stamped.schema).where(F.col("dt") == F.lit(day))
    return today.join(source.select(*SCOPE), SCOPE, "left_semi")


def scan_latest_features(spark: SparkSession, lk: Lake) -> DataFrame:
    """The newest stored feature partition of each scope, with its checks report.

    A scope whose checks report is missing keeps its rows, with null check
    columns.
    """
    rows = lake.latest_stored(stored_features(spark, lk))
    if path_exists(spark, lk.checks):
        checks = lake.read_json_store(spark, lk.checks, lake.CHECKS_SCHEMA).select(
            *PARTITION,
            F.col("rows").alias("checks_rows"),
            F.col("cols").alias("checks_cols"),
            F.col("ou25_rate").alias("checks_ou25_rate"),
        )
        return rows.join(checks, PARTITION, "left")
    return rows.select(
        "*",
        F.lit(None).cast("bigint").alias("checks_rows"),
        F.lit(None).cast("bigint").alias("checks_cols"),
        F.lit(None).cast("double").alias("checks_ou25_rate"),
    )


def upsert_features(stored: DataFrame, silver: DataFrame) -> DataFrame:
    """The feature table after recomputing only scopes whose silver snapshot changed.

    ``stored`` carries each row's source silver date (``silver_dt``).  A scope
    is recomputed when its newest silver date is newer than that, or when it
    is not stored yet; its rows are replaced whole.  Other scopes keep their
    stored rows.  Only the changed scopes' silver rows are read for the
    rebuild.
    """
    newest = silver.groupBy(*SCOPE).agg(F.max("dt").alias("_new"))
    have = stored.groupBy(*SCOPE).agg(F.max("silver_dt").alias("_old"))
    changed = newest.join(have, SCOPE, "left").where(
        F.col("_old").isNull() | (F.col("_new") > F.col("_old"))
    ).select(*SCOPE, F.col("_new").alias("silver_dt"))
    # One small row per scope, sent to the rows: nothing is shuffled to find out what changed.
    changed = F.broadcast(session.materialize(changed))
    rebuilt = feat.build_features(silver.join(changed, SCOPE, "left_semi")).join(changed, SCOPE, "left")
    kept = stored.join(changed, SCOPE, "left_anti")
    return kept.select(*FEATURE_COLUMNS, "silver_dt").unionByName(rebuilt.select(*FEATURE_COLUMNS, "silver_dt"))


def run_features_upsert(spark: SparkSession, silver: DataFrame, lk: Lake, run_time: _dt.datetime) -> DataFrame:
    """Write features for the changed scopes only, under the run date."""
    session.prepare(spark)
    stored = lake.latest_stored(stored_features(spark, lk)).drop("dt")
    result = session.materialize(upsert_features(stored, silver))
    changed = result.join(stored.select(*SCOPE, "silver_dt").distinct(), SCOPE + ["silver_dt"], "left_anti")
    _store_features(changed, changed, lk, run_time)
    _report_empty_features(silver.select(*SCOPE).distinct(), result, lk, run_time)
    return result


def daily_refresh(responses: DataFrame, objects: DataFrame, silver: DataFrame) -> DataFrame:
    """The feature table after landing new responses and refreshing silver.

    New responses are landed (skipping paths already stored) and become
    bronze objects; silver is rebuilt for each scope's newest bronze date and
    merged into the store; features are rebuilt from the refreshed store.
    """
    docs = landing.land_documents(responses).join(objects.select("path"), "path", "left_anti")
    # This run's new documents (bounded by one run's fetches) are computed once.
    new_objects = session.materialize(landing.as_objects(docs, F.col("fetched_at")))
    extended = objects.select("path", "modification_time", "size_bytes", "content", *PARTITION).unionByName(new_objects)
    # The rebuilt partitions feed several branches of the feature plan; they
    # are computed once instead of decoding bronze again for each branch.
    rebuilt = session.materialize(sil.build_silver(extended))
    store = sil.merge_into_store(silver, rebuilt, rebuilt.select(*PARTITION))
    return feat.build_features(store)


def run_daily_refresh(spark: SparkSession, responses: DataFrame, lk: Lake, run_time: _dt.datetime) -> DataFrame:
    """Land responses, rebuild silver of the scopes that they belong to, then features of every scope; all written.

    Scopes are taken from the responses, landed now or by an earlier run that
    stopped half-way, so running again with the same responses completes it.
    Returns each scope's newest stored features.
    """
    session.prepare(spark)
    run_land_bronze(spark, responses, lk, run_time)
    scopes = session.materialize(landing.land_documents(responses).select(*SCOPE).distinct())
    silver = run_build_silver(spark, lake.read_bronze_store(spark, lk.bronze).join(scopes, SCOPE, "left_semi"), lk)
    run_build_features(spark, stored_silver(spark, lk, silver.schema), lk, run_time)
    return lake.latest_stored(stored_features(spark, lk))


def run_fixture_history(spark: SparkSession, silver: DataFrame, lk: Lake) -> DataFrame:
    """Write every version of every fixture, replacing what each scope had before."""
    session.prepare(spark)
    lake.overwrite_partitions(fixture_history(silver), lk.fixture_history, keys=SCOPE)
    return spark.read.parquet(lk.fixture_history)


def run_fixture_history_update(spark: SparkSession, snapshots: DataFrame, lk: Lake) -> DataFrame:
    """Bring the stored history up to date with new ``snapshots``; scopes without one keep their files.

    The earlier snapshots' dates are those of the stored silver.
    """
    session.prepare(spark)
    stored = spark.read.parquet(lk.fixture_history)
    dates = stored_silver(spark, lk).select(*PARTITION)
    merged = session.materialize(updated_history(stored, dates, snapshots))
    lake.overwrite_partitions(merged, lk.fixture_history, keys=SCOPE)
    return spark.read.parquet(lk.fixture_history)


def run_current_fixtures(spark: SparkSession, silver: DataFrame, lk: Lake) -> DataFrame:
    """Write the newest version of every fixture, replacing what each scope had before."""
    session.prepare(spark)
    lake.overwrite_partitions(current_fixtures(silver), lk.current_fixtures, keys=SCOPE)
    return spark.read.parquet(lk.current_fixtures)


def run_serve_silver_requests(spark: SparkSession, requests_df: DataFrame, objects: DataFrame, lk: Lake) -> DataFrame:
    """Build silver for every partition that 'silver' requests name, into a layer of its own.

    A request may ask for some statuses only, so what it gets is not a whole
    snapshot and must not replace one in the silver store.

    Requests that resolve to no data file or to no item are written to the
    unserved-requests report with their reason instead of failing the run.
    """
    from pitchlake.plans import requests as rq

    session.prepare(spark)
    rows = rq.run_requested_scopes(requests_df, objects)
    lake.write_silver(rows, lk.requested_silver)
    rq.unserved_requests(requests_df, objects).write.mode("overwrite").parquet(lk.unserved_requests)
    return _read_written(spark, lk.requested_silver, rows)


def run_qa_reports(spark: SparkSession, silver: DataFrame, lk: Lake, run_time: _dt.datetime) -> DataFrame:
    """Write the silver and feature quality reports for every scope.

    The silver report is stored under each scope's silver date, the feature
    report under the run date; the required-column check is stored beside
    them and never fails the run when a column is missing (the statistics of
    a missing column are simply absent).
    """
    from pitchlake.operators import quality

    session.prepare(spark)
    silver_report = quality.qa_silver_report(silver)
    lake.overwrite_partitions(silver_report, lk.qa_silver)
    features = stored_features(spark, lk) if path_exists(spark, lk.features) else None
    if features is not None:
        latest = lake.latest_stored(features).drop("dt", "silver_dt")
        lake.overwrite_partitions(lake.with_run_date(quality.qa_features_report(latest), run_time), lk.qa_features)
    quality.required_columns(silver).write.mode("overwrite").parquet(lk.qa_required_columns)
    return lake.read_store(spark, lk.qa_silver)
