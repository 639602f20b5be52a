"""Bronze decoding against a plain-Python reading of the same documents."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pitchlake.plans import silver as sil
from pitchlake.schemas import SILVER_COLUMNS, SILVER_TABLE_COLUMNS
from pitchlake.sources import bronze as B
from pitchlake.sources import tables as T
from tests import bronze_model as M
from tests.conftest import assert_same_rows, tables_dir

OBJECT_SCHEMA = (
    "path string, modification_time timestamp, size_bytes bigint, content binary, "
    "league int, season int, dt date"
)


def objects_as_dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_items_match_python_decoder(spark, folder):
    objs = T.bronze(spark, tables_dir(folder))
    expected = M.items_of(objects_as_dicts(objs))
    cols = ["path", "league", "season", "dt", "pos"] + SILVER_COLUMNS
    got = B.bronze_items(objs).select(*cols).collect()
    assert_same_rows(got, [tuple(r[c] for c in cols) for r in expected], cols)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_audit_matches_python_decoder(spark, folder):
    objs = T.bronze(spark, tables_dir(folder))
    expected = []
    for o in objects_as_dicts(objs):
        if not o["path"].endswith(".json"):
            continue
        utf8, shape, status, items = M.decode(o["content"])
        expected.append((o["path"], utf8, shape, status, len(items) if status == "ok" else None))
    got = B.document_audit(objs).select("path", "utf8", "shape", "status", "items").collect()
    assert_same_rows(got, expected, ["path", "utf8", "shape", "status", "items"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_build_silver_matches_python(spark, folder):
    objs = T.bronze(spark, tables_dir(folder))
    expected = M.build_silver(objects_as_dicts(objs))
    got = sil.build_silver(objs).collect()
    assert_same_rows(got, [tuple(r[c] for c in SILVER_TABLE_COLUMNS) for r in expected], SILVER_TABLE_COLUMNS)


def make_objects(spark, docs):
    """Objects of one scope from (path suffix, dt, bytes) triples."""
    rows = []
    for i, (name, day, content) in enumerate(docs):
        rows.append((
            f"bronze/fixtures/league=9/season=2021/dt={day}/{name}",
            dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i),
            len(content), bytearray(content), 9, 2021, dt.date.fromisoformat(day),
        ))
    return spark.createDataFrame(rows, OBJECT_SCHEMA)


# An invented fixture item with every field the decoder reads.
ITEM = {
    "fixture": {"id": 1, "date": "2021-02-27T16:00:00-03:00", "status": {"short": "FT", "long": "Match Finished", "elapsed": 90},
                "venue": {"name": "North Ground", "city": "Northtown"}},
    "league": {"id": 9, "name": "League 9", "season": 2021},
    "teams": {"home": {"id": 1, "name": "North"}, "away": {"id": 2, "name": "South"}},
    "goals": {"home": 2, "away": 0},
    "score": {"halftime": {"home": 1, "away": 0}},
}


def doc(value) -> bytes:
    return json.dumps(value).encode()


def test_envelope_shapes_give_the_same_row(spark):
    shapes = [
        {"endpoint": "fixtures", "data": {"response": [ITEM]}},
        {"data": [ITEM]},
        {"response": [ITEM]},
        [ITEM],
    ]
    objs = make_objects(spark, [(f"s{i}.json", "2025-01-01", doc(s)) for i, s in enumerate(shapes)])
    audit = {r.path.split("/")[-1]: r.shape for r in B.document_audit(objs).collect()}
    assert audit == {"s0.json": "data.response", "s1.json": "data", "s2.json": "response", "s3.json": "list"}
    rows = B.bronze_items(objs).select(*SILVER_COLUMNS).distinct().collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.fixture_ts_utc == dt.datetime(2021, 2, 27, 19, 0)
    assert (r.goals_home, r.goals_away, r.score_ht_home, r.venue_city) == (2, 0, 1, "Northtown")


def test_documents_without_items_and_quarantine(spark):
    objs = make_objects(spark, [
        ("a.json", "2025-01-01", doc({"x": 1})),
        ("b.json", "2025-01-01", doc({"response": []})),
        ("c.json", "2025-01-01", doc({"data": None, "response": [ITEM]})),
        ("d.json", "2025-01-01", doc({"response": None})),
        ("e.json", "2025-01-01", b'{"response": [{"fixture": '),
        ("f.json", "2025-01-01", doc({"response": [ITEM, 5]})),
        ("marker/", "2025-01-01", b""),
    ])
    audit = {r.path.split("/")[-1]: (r.shape, r.status, r.items) for r in B.document_audit(objs).collect()}
    assert audit == {
        "a.json": ("none", "ok", 0),
        "b.json": ("response", "ok", 0),
        "c.json": ("none", "ok", 0),
        "d.json": ("response", "null_response", None),
        "e.json": (None, "invalid_json", None),
        "f.json": ("response", "non_object_item", None),
    }
    q = {r.path.split("/")[-1]: r.reason for r in B.quarantine(objs).collect()}
    assert q == {"d.json": "null_response", "e.json": "invalid_json", "f.json": "non_object_item"}
    assert B.bronze_items(objs).count() == 0


def test_invalid_utf8_byte_is_dropped(spark):
    item = json.loads(json.dumps(ITEM))
    item["teams"]["home"]["name"] = "NorthXX"
    raw = doc({"response": [item]}).replace(b"NorthXX", b"North\xffX")
    objs = make_objects(spark, [("a.json", "2025-01-01", raw)])
    assert B.document_audit(objs).first().utf8 == "repaired"
    assert B.bronze_items(objs).first().home_team == "NorthX"


def test_integer_coercion(spark):
    items = []
    for i, goals in enumerate(["2", 2.0, "abc", None, "", " 3 "]):
        it = json.loads(json.dumps(ITEM))
        it["fixture"]["id"] = i
        it["goals"]["home"] = goals
        items.append(it)
    objs = make_objects(spark, [("a.json", "2025-01-01", doc({"response": items}))])
    got = {r.fixture_id: r.goals_home for r in B.bronze_items(objs).collect()}
    assert got == {0: 2, 1: 2, 2: None, 3: None, 4: None, 5: 3}
    audit = {(r.pos, r.field): (r.raw, r.value) for r in B.integer_coercion_audit(objs).collect()}
    assert audit[(0, "goals_home")] == ('"2"', 2)
    assert audit[(1, "goals_home")] == ("2.0", 2)
    assert audit[(2, "goals_home")] == ('"abc"', None)
    assert (3, "goals_home") not in audit


def test_fractional_goal_fails_the_job(spark):
    it = json.loads(json.dumps(ITEM))
    it["goals"]["home"] = 2.5
    objs = make_objects(spark, [("a.json", "2025-01-01", doc({"response": [it]}))])
    with pytest.raises(Exception, match="fractional"):
        B.bronze_items(objs).collect()


def test_kickoff_parsing(spark):
    texts = ["2021-02-27T16:00:00-03:00", "2021-02-27T19:00:00Z", "2021-02-27T19:00:00.250+00:00", "TBD", "", None, "2021-02-27"]
    items = []
    for i, t in enumerate(texts):
        it = json.loads(json.dumps(ITEM))
        it["fixture"]["id"] = i
        it["fixture"]["date"] = t
        items.append(it)
    objs = make_objects(spark, [("a.json", "2025-01-01", doc({"response": items}))])
    got = {r.pos: (r.fixture_ts_utc, r.parsed) for r in B.kickoff_parse(objs).collect()}
    assert got[0] == (dt.datetime(2021, 2, 27, 19, 0), True)
    assert got[1] == (dt.datetime(2021, 2, 27, 19, 0), True)
    assert got[2] == (dt.datetime(2021, 2, 27, 19, 0, 0, 250000), True)
    for i in (3, 4, 5, 6):
        assert got[i] == (None, False)


def test_silver_keeps_last_item_per_id_and_newest_date(spark):
    first = json.loads(json.dumps(ITEM))
    second = json.loads(json.dumps(ITEM))
    second["goals"]["home"] = 5
    second["fixture"]["venue"] = None
    older = json.loads(json.dumps(ITEM))
    older["fixture"]["id"] = 77
    nulls = [json.loads(json.dumps(ITEM)) for _ in range(2)]
    for n in nulls:
        n["fixture"]["id"] = None
    nulls[1]["goals"]["away"] = 4
    objs = make_objects(spark, [
        ("fixtures_snapshot_20250101T000000.json", "2025-01-01", doc({"response": [older]})),
        ("fixtures_snapshot_20250102T090000.json", "2025-01-02", doc({"response": [first, nulls[0]]})),
        ("fixtures_snapshot_20250102T100000.json", "2025-01-02", doc({"response": [second, nulls[1]]})),
        ("newer-marker/", "2025-01-03", b""),
    ])
    rows = {r.fixture_id: r for r in sil.build_silver(objs).collect()}
    assert set(rows) == {1, None}
    assert rows[1].goals_home == 5 and rows[1].venue_name is None
    assert rows[1].dt == dt.date(2025, 1, 2)
    assert rows[None].goals_away == 4
    latest = sil.latest_bronze_partition(objs).first()
    assert (latest.dt, latest.files) == (dt.date(2025, 1, 2), 2)


def test_key_parts(spark):
    objs = make_objects(spark, [
        ("fixtures_snapshot_20250102T093015.json", "2025-01-02", doc([])),
        ("x/", "2025-01-02", b""),
    ])
    parts = {r.path.split("/")[-1] or "marker": r for r in B.key_parts(objs).collect()}
    snap = parts["fixtures_snapshot_20250102T093015.json"]
    assert snap.stamp == dt.datetime(2025, 1, 2, 9, 30, 15)
    assert (snap.key_league, snap.key_season, snap.key_dt, snap.consistent) == (9, 2021, dt.date(2025, 1, 2), True)
    assert parts["marker"].stamp is None


def test_duplicate_items_report(spark):
    a = json.loads(json.dumps(ITEM))
    b = json.loads(json.dumps(ITEM))
    b["goals"]["home"] = 3
    objs = make_objects(spark, [
        ("p1.json", "2025-01-02", doc({"response": [a, a]})),
        ("p2.json", "2025-01-02", doc({"response": [b]})),
    ])
    r = sil.duplicate_items_report(objs).first()
    assert (r.fixture_id, r.copies, r.files, r.versions) == (1, 3, 2, 2)


def test_decoding_does_not_depend_on_partitioning(spark):
    objs = T.bronze(spark, tables_dir("sf0.001"))
    one = B.bronze_items(objs.coalesce(1)).collect()
    many = B.bronze_items(objs.repartition(7)).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def test_repeated_json_key_keeps_the_last_value(spark):
    from pitchlake import session

    session.prepare(spark)
    raw = doc({"response": [ITEM]}).replace(b'"goals": {"home": 2', b'"goals": {"home": 7, "home": 2')
    objs = make_objects(spark, [("a.json", "2025-01-01", raw)])
    assert B.document_audit(objs).first().status == "ok"
    assert B.bronze_items(objs).first().goals_home == 2


def test_skipped_scopes_and_unserved_requests(spark):
    from pitchlake.plans import requests as rq

    objs = make_objects(spark, [
        ("ok.json", "2025-01-01", doc({"response": [ITEM]})),
        ("empty.json", "2025-01-02", doc({"response": []})),
        ("bad.json", "2025-01-03", doc({"response": None})),
        ("marker/", "2025-01-04", b""),
    ])
    skipped = {r.dt: r.reason for r in sil.skipped_scopes(objs).collect()}
    assert skipped == {dt.date(2025, 1, 3): "no_items_quarantined"}
    every = objs.select("league", "season", "dt").distinct()
    reasons = {r.dt: r.reason for r in sil.empty_partitions(B.decode_documents(objs), every).collect()}
    assert reasons == {
        dt.date(2025, 1, 2): "no_items",
        dt.date(2025, 1, 3): "no_items_quarantined",
        dt.date(2025, 1, 4): "no_data_file",
    }
    # Invented run requests: one served, one for a date with no data file,
    # one for a league that has no bronze, one whose status filter keeps nothing.
    reqs = spark.createDataFrame(
        [
            (1, "silver", 9, 2021, None, dt.date(2025, 1, 1), dt.datetime(2025, 2, 1)),
            (2, "silver", 9, 2021, None, dt.date(2025, 1, 4), dt.datetime(2025, 2, 1)),
            (3, "silver", 77, None, None, None, dt.datetime(2025, 2, 1)),
            (4, "silver", 9, 2021, "NS", dt.date(2025, 1, 1), dt.datetime(2025, 2, 1)),
        ],
        "request_id bigint, target string, league bigint, season bigint, status string, dt date, requested_at timestamp",
    )
    got = {r.request_id: r.reason for r in rq.unserved_requests(reqs, objs).collect()}
    assert got == {2: "no_object", 3: "no_object", 4: "no_item"}
    rows = rq.run_requested_scopes(reqs, objs).collect()
    assert [(r.fixture_id, r.dt) for r in rows] == [(1, dt.date(2025, 1, 1))]
