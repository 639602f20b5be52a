"""Bronze inventories, store refresh and name variants against brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitchlake.operators import quality, snapshots
from pitchlake.plans import silver as sil
from pitchlake.schemas import SILVER_COLUMNS, SILVER_TABLE_COLUMNS
from pitchlake.sources import bronze as B
from pitchlake.sources import tables as T
from tests import bronze_model as M
from tests.conftest import assert_same_rows, tables_dir


def test_partition_inventory_matches_python(spark):
    objects = T.bronze(spark, tables_dir("odd"))
    objs = [r.asDict() for r in objects.collect()]
    items = M.items_of(objs)
    expected = {}
    for o in objs:
        k = (o["league"], o["season"], o["dt"])
        e = expected.setdefault(k, {"files": 0, "markers": 0, "bytes": 0, "quarantined": 0, "times": []})
        if o["path"].endswith(".json"):
            e["files"] += 1
            e["bytes"] += o["size_bytes"]
            e["times"].append(o["modification_time"])
            if M.decode(o["content"])[2] != "ok":
                e["quarantined"] += 1
        else:
            e["markers"] += 1
    rows = []
    for k, e in expected.items():
        its = [i for i in items if (i["league"], i["season"], i["dt"]) == k]
        ids = {i["fixture_id"] for i in its if i["fixture_id"] is not None}
        rows.append(k + (e["files"], e["markers"], e["bytes"], e["quarantined"], len(its), len(ids),
                         min(e["times"]) if e["times"] else None, max(e["times"]) if e["times"] else None))
    got = sil.bronze_partition_inventory(objects)
    assert_same_rows(got.collect(), rows, got.columns)


def test_latest_bronze_partition_skips_marker_only_dates(spark):
    objects = T.bronze(spark, tables_dir("odd"))
    best = {}
    for o in (r.asDict() for r in objects.collect()):
        if o["path"].endswith(".json"):
            k = (o["league"], o["season"])
            cur = best.get(k)
            if cur is None or o["dt"] > cur[0]:
                best[k] = [o["dt"], 1, o["size_bytes"]]
            elif o["dt"] == cur[0]:
                cur[1] += 1
                cur[2] += o["size_bytes"]
    expected = [k + tuple(v) for k, v in best.items()]
    got = sil.latest_bronze_partition(objects)
    assert_same_rows(got.collect(), expected, got.columns)


def test_duplicate_items_report_matches_python(spark):
    objects = T.bronze(spark, tables_dir("odd"))
    groups = {}
    for r in M.items_of([o.asDict() for o in objects.collect()]):
        groups.setdefault((r["league"], r["season"], r["dt"], r["fixture_id"]), []).append(r)
    expected = []
    for k, rows in groups.items():
        if len(rows) > 1:
            versions = {tuple(r[c] for c in SILVER_COLUMNS) for r in rows}
            expected.append(k + (len(rows), len({r["path"] for r in rows}), len(versions)))
    got = sil.duplicate_items_report(objects)
    assert_same_rows(got.collect(), expected, got.columns)


def test_refresh_replaces_only_rebuilt_partitions(spark):
    root = tables_dir("odd")
    store, objects = T.silver(spark, root), T.bronze(spark, root)
    built = sil.build_silver(objects)
    parts = {(r.league, r.season, r.dt) for r in built.select("league", "season", "dt").distinct().collect()}
    kept = [tuple(r[c] for c in SILVER_TABLE_COLUMNS) for r in store.collect() if (r.league, r.season, r.dt) not in parts]
    expected = kept + [tuple(r) for r in built.select(*SILVER_TABLE_COLUMNS).collect()]
    got = sil.refresh_silver_store(store, objects)
    assert_same_rows(got.collect(), expected, SILVER_TABLE_COLUMNS)
    again = sil.merge_into_store(got, built, built.select("league", "season", "dt"))
    assert_same_rows(again.collect(), expected, SILVER_TABLE_COLUMNS)


def test_team_name_variants_normalise_case_space_and_unicode(spark):
    # Invented team names: the same club spelled with other case, spacing and
    # a decomposed accent, and a second club with one spelling.
    names = ["Atlético North", "ATLÉTICO  NORTH ", "Atlético North", "South Rovers", "South Rovers"]
    rows = [(9, 2021, dt.date(2025, 1, 1), i, 1 if i < 3 else 2, n, 3, "Other") for i, n in enumerate(names)]
    df = spark.createDataFrame(
        rows, "league int, season int, dt date, fixture_id bigint, home_team_id bigint, home_team string, away_team_id bigint, away_team string"
    )
    got = {r.team_id: r for r in quality.team_name_variants(df).collect()}
    assert set(got) == {1}
    assert got[1].raw_variants == 3 and got[1].normalized_variants == 1
    assert got[1].names == sorted(names[:3])


def test_quarantine_lists_only_bad_data_files(spark):
    objects = T.bronze(spark, tables_dir("odd"))
    expected = []
    for o in (r.asDict() for r in objects.collect()):
        if o["path"].endswith(".json"):
            status = M.decode(o["content"])[2]
            if status != "ok":
                expected.append((o["path"], o["league"], o["season"], o["dt"], status))
    got = B.quarantine(objects)
    assert_same_rows(got.collect(), expected, got.columns)
    assert got.where(~F.col("path").endswith(".json")).count() == 0


def test_key_parts_match_python(spark):
    import re

    objects = T.bronze(spark, tables_dir("odd"))
    expected = []
    for o in (r.asDict() for r in objects.collect()):
        p = o["path"]

        def seg(name):
            m = re.search(rf"(?:^|/){name}=([^/]*)(?:/|$)", p)
            return m.group(1) if m and m.group(1) else None

        def num(x):
            return int(x) if x is not None and re.fullmatch(r"[+-]?\d+", x) else None

        def day(x):
            try:
                return dt.date.fromisoformat(x) if x and re.fullmatch(r"\d{4}-\d{2}-\d{2}", x) else None
            except ValueError:
                return None

        m = re.search(r"(?:^|/)fixtures_snapshot_(\d{8}T\d{6})\.json$", p)
        stamp = dt.datetime.strptime(m.group(1), "%Y%m%dT%H%M%S") if m else None
        kl, ks, kd = num(seg("league")), num(seg("season")), day(seg("dt"))
        expected.append((p, kl, ks, kd, stamp, (kl, ks, kd) == (o["league"], o["season"], o["dt"])))
    got = B.key_parts(objects)
    assert_same_rows(got.collect(), expected, got.columns)


def test_kickoff_parse_matches_python(spark):
    objects = T.bronze(spark, tables_dir("odd"))
    expected = [
        (r["path"], r["pos"], r["fixture_date_utc"], M.kickoff(r["fixture_date_utc"]), M.kickoff(r["fixture_date_utc"]) is not None)
        for r in M.items_of([o.asDict() for o in objects.collect()])
    ]
    got = B.kickoff_parse(objects)
    assert_same_rows(got.collect(), expected, got.columns)


def test_integer_coercion_audit_matches_python(spark):
    import json

    objects = T.bronze(spark, tables_dir("odd"))
    expected = []
    for o in (r.asDict() for r in objects.collect()):
        if not o["path"].endswith(".json"):
            continue
        _, _, status, items = M.decode(o["content"])
        if status != "ok":
            continue
        for pos, item in enumerate(items):
            for field in sorted(M.INTS):
                raw = M.leaf(item, M.PATHS[field])
                if raw is None or (isinstance(raw, int) and not isinstance(raw, bool)):
                    continue
                expected.append((o["path"], pos, field, json.dumps(raw, ensure_ascii=False), M.as_int(raw)))
    got = B.integer_coercion_audit(objects)
    assert_same_rows(got.collect(), expected, got.columns)


def test_team_name_variants_match_python(spark):
    import unicodedata

    silver = T.silver(spark, tables_dir("odd"))
    names = {}
    for r in silver.select("home_team_id", "home_team", "away_team_id", "away_team").collect():
        for tid, name in ((r.home_team_id, r.home_team), (r.away_team_id, r.away_team)):
            if tid is not None and name is not None:
                names.setdefault(tid, set()).add(name)

    def norm(s):
        return " ".join(unicodedata.normalize("NFC", s).split()).casefold()

    expected = [
        (tid, len(v), len({norm(n) for n in v}), sorted(v))
        for tid, v in names.items() if len(v) > 1
    ]
    got = quality.team_name_variants(silver)
    assert_same_rows(got.collect(), expected, got.columns)


def test_history_gives_every_snapshot_back(spark):
    from pitchlake.schemas import SILVER_COLUMNS

    silver = spark.read.parquet(f"{tables_dir('sf0.001')}/silver_fixtures.parquet")
    columns = ["league", "season", *SILVER_COLUMNS]
    versions = snapshots.fixture_history(silver)
    dates = silver.select("league", "season", "dt").distinct()
    held = versions.join(dates, ["league", "season"]).where("valid_from <= dt and (valid_to is null or valid_to > dt)")
    assert_same_rows(held.select(*columns, "dt").collect(), silver.select(*columns, "dt").collect(), columns)
    assert versions.count() < silver.count()


def test_features_as_of_a_date_ignore_later_snapshots(spark):
    import datetime

    from pitchlake.plans.features import build_features, features_as_of

    silver = spark.read.parquet(f"{tables_dir('sf0.001')}/silver_fixtures.parquet")
    dates = sorted(r.dt for r in silver.select("dt").distinct().collect())
    middle = dates[len(dates) // 2]
    for day, known in ((middle, [d for d in dates if d <= middle]), (datetime.date(2100, 1, 1), dates)):
        expected = build_features(silver.where(silver.dt.isin(known)))
        assert_same_rows(features_as_of(silver, day).collect(), expected.collect(), expected.columns)
