"""Streaming jobs: restart from checkpoints, arrival order, and equality with batch."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pitchlake.plans import silver as sil
from pitchlake.sources import tables as T
from pitchlake.streaming import jobs as S
from pitchlake.streaming.sources import run_to_end
from tests.conftest import assert_same_rows, tables_dir


def write_chunks(table, folder, groups):
    """Write row groups of an Arrow table as separate files, oldest first."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 10_000
    for i, idx in enumerate(groups):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.take(idx), path)
        os.utime(path, (base + i, base + i))


def arrow(spark, root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet"))


def bronze_in_arrival_order(spark, root, scratch_dir, first_part_only=False):
    """Bronze objects in files by modification time, one late object of an old date last.

    With ``first_part_only`` only the first half of the files is written and
    a function writing the rest is returned as well, to stop and restart a
    stream in between.
    """
    table = arrow(spark, root, "bronze_objects").sort_by("modification_time")
    n = table.num_rows
    order = list(range(n))
    dts = table.column("dt").to_pylist()
    oldest = min(range(n), key=lambda i: dts[i])
    order.remove(oldest)
    order.append(oldest)
    groups = [order[i:i + 3] for i in range(0, n, 3)]
    src = os.path.join(scratch_dir, "in")
    folder = os.path.join(src, "bronze_objects")
    if not first_part_only:
        write_chunks(table, folder, groups)
        return src
    half = len(groups) // 2
    write_chunks(table, folder, groups[:half])

    def write_rest():
        base = time.time()
        for i, idx in enumerate(groups[half:], start=half):
            path = os.path.join(folder, f"part-{i:04d}.parquet")
            pq.write_table(table.take(idx), path)
            os.utime(path, (base + i, base + i))

    return src, write_rest


def test_silver_stream_ends_equal_to_batch_build(spark, scratch_dir):
    root = tables_dir("sf0.01")
    src, write_rest = bronze_in_arrival_order(spark, root, scratch_dir, first_part_only=True)
    work = os.path.join(scratch_dir, "work")
    run_to_end(S.silver_stream(spark, src, work, f"{work}/silver", max_files=2, compact_every=4))
    write_rest()
    run_to_end(S.silver_stream(spark, src, work, f"{work}/silver", max_files=2, compact_every=4))
    assert any(name.startswith("items_compacted=") for name in os.listdir(work))
    got = S.current_silver(spark, work)
    expected = sil.build_silver(T.bronze(spark, root))
    assert_same_rows(got.collect(), expected.select(*got.columns).collect(), got.columns)


def test_upsert_stream_keeps_newest_item_per_fixture(spark, scratch_dir):
    root = tables_dir("sf0.01")
    src, write_rest = bronze_in_arrival_order(spark, root, scratch_dir, first_part_only=True)
    work = os.path.join(scratch_dir, "work")
    run_to_end(S.upsert_stream(spark, src, work, max_files=2, compact_every=3))
    write_rest()
    run_to_end(S.upsert_stream(spark, src, work, max_files=2, compact_every=3))
    assert any(name.startswith("compacted=") for name in os.listdir(work))
    got = S.current_from_updates(S.read_current_updates(spark, work))
    from pitchlake.sources import bronze as B

    items = B.bronze_items(T.bronze(spark, root)).where(F.col("fixture_id").isNotNull()).collect()
    best, seen = {}, {}
    for r in items:
        k = (r.league, r.season, r.fixture_id)
        seen[k] = seen.get(k, 0) + 1
        if k not in best or (r.dt, r.path, r.pos) > (best[k].dt, best[k].path, best[k].pos):
            best[k] = r
    cols = got.columns
    expected = [tuple(list(best[k][c] for c in cols[:-2]) + [seen[k], best[k].path]) for k in best]
    assert_same_rows(got.collect(), expected, cols)


def test_fetch_health_drops_late_rows(spark, scratch_dir):
    base = dt.datetime(2025, 1, 1, 10, 0)
    minutes = [0, 30, 200, 60, 150, 210, 90]
    rows = [(i + 1, 9, 2021, "FT", base + dt.timedelta(minutes=m), 200 if i % 3 else 503, "{}") for i, m in enumerate(minutes)]
    import pyarrow as pa

    schema = pa.schema([
        ("response_id", pa.int64()), ("league", pa.int64()), ("season", pa.int64()), ("status", pa.string()),
        ("fetched_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()), ("body", pa.string()),
    ])
    utc_rows = [r[:4] + (r[4].replace(tzinfo=dt.timezone.utc),) + r[5:] for r in rows]
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in utc_rows], schema=schema)
    src = os.path.join(scratch_dir, "in")
    write_chunks(table, os.path.join(src, "api_responses"), [[0, 1, 2], [3, 4], [5, 6]])
    work = os.path.join(scratch_dir, "work")
    run_to_end(S.health_stream(spark, src, work, max_files=1))
    got = spark.read.parquet(f"{work}/counts").groupBy("window_start", "http_status").agg(F.sum("responses").alias("n")).collect()
    expected, running = {}, None
    for rid, _, _, _, ts, status, _ in rows:
        late = running is not None and ts < running - dt.timedelta(hours=1)
        running = ts if running is None else max(running, ts)
        if not late:
            key = (ts.replace(minute=0), status)
            expected[key] = expected.get(key, 0) + 1
    assert {(r.window_start, r.http_status): r.n for r in got} == expected
    late_ids = {r.response_id for r in spark.read.parquet(f"{work}/late").collect()}
    assert late_ids == {4, 7}


def test_fetch_health_on_stored_responses_matches_python(spark):
    root = tables_dir("sf0.1")
    got = {(r.window_start, r.http_status): r.responses for r in S.stream_fetch_health(spark, root).collect()}
    rows = sorted(T.api_responses(spark, root).select("response_id", "fetched_at", "http_status").collect())
    expected, running = {}, None
    for rid, ts, status in rows:
        late = running is not None and ts < running - dt.timedelta(hours=1)
        running = ts if running is None else max(running, ts)
        if not late:
            key = (ts.replace(minute=0, second=0, microsecond=0), status)
            expected[key] = expected.get(key, 0) + 1
    assert got == expected


def forget_last_commit(work):
    """Take back a stream's last commit, as when it was stopped just before it."""
    commits = os.path.join(work, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_silver_stream_repeats_a_batch_stopped_after_compaction(spark, scratch_dir):
    root = tables_dir("sf0.001")
    src, work = bronze_in_arrival_order(spark, root, scratch_dir), os.path.join(scratch_dir, "work")
    for _ in range(2):
        run_to_end(S.silver_stream(spark, src, work, f"{work}/silver", max_files=1, compact_every=1))
        got = S.current_silver(spark, work)
        expected = sil.build_silver(T.bronze(spark, root))
        assert_same_rows(got.collect(), expected.select(*got.columns).collect(), got.columns)
        forget_last_commit(work)


def test_upsert_stream_repeats_a_batch_stopped_after_compaction(spark, scratch_dir):
    root = tables_dir("sf0.001")
    src, work = bronze_in_arrival_order(spark, root, scratch_dir), os.path.join(scratch_dir, "work")
    run_to_end(S.upsert_stream(spark, src, work, max_files=1, compact_every=1))
    before = S.current_from_updates(S.read_current_updates(spark, work)).collect()
    forget_last_commit(work)
    run_to_end(S.upsert_stream(spark, src, work, max_files=1, compact_every=1))
    after = S.current_from_updates(S.read_current_updates(spark, work))
    assert_same_rows(after.collect(), before, after.columns)


def test_responses_of_one_second_are_all_stored_however_they_are_batched(spark, scratch_dir):
    table = arrow(spark, tables_dir("sf0.1"), "api_responses")
    good = table.column("http_status").to_pylist().index(200)
    table = table.take([good, good]).set_column(0, "response_id", [[1, 2]])
    for name, groups in {"one": [[0, 1]], "two": [[0], [1]]}.items():
        src, work = os.path.join(scratch_dir, name), os.path.join(scratch_dir, f"{name}-work")
        write_chunks(table, os.path.join(src, "api_responses"), groups)
        run_to_end(S.land_stream(spark, src, work, max_files=1))
        forget_last_commit(work)
        run_to_end(S.land_stream(spark, src, work, max_files=1))
        assert spark.read.parquet(f"{work}/bronze").count() == 2


def test_streams_read_tables_kept_as_folders_of_files(spark, scratch_dir):
    rows = spark.range(6).select(
        F.col("id").alias("response_id"), F.lit(39).alias("league"), F.lit(2024).alias("season"), F.lit("{}").alias("body"),
        F.timestamp_seconds(F.col("id") * 60).alias("fetched_at"), F.lit(200).alias("http_status"),
    )
    rows.repartition(3).write.parquet(f"{scratch_dir}/api_responses.parquet")
    hours = S.stream_fetch_health(spark, scratch_dir).collect()
    assert [(h["http_status"], h["responses"]) for h in hours] == [(200, 6)]


def test_upserts_read_a_folder_of_files(spark, scratch_dir):
    objects = T.bronze(spark, tables_dir("sf0.001"))
    objects.repartition(3).write.parquet(f"{scratch_dir}/bronze_objects.parquet")
    found, expected = (S.stream_fixture_upserts(spark, d) for d in (scratch_dir, tables_dir("sf0.001")))
    assert_same_rows(found.collect(), expected.collect(), expected.columns)
    assert found.count() > 0
