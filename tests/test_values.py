"""Values that are easily damaged: exact halves, replacement characters and numbers too large to store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchlake.functions.columns import integer_from_text, parse_kickoff
from pitchlake.operators.quality import percent_null
from pitchlake.sources.bronze import decode_documents


def test_null_percentage_rounds_exact_halves_to_even(spark):
    rows = spark.range(160).select(F.when(F.col("id") >= 23, 1).alias("x"))
    assert rows.agg(percent_null("x")).first()[0] == 14.38


def test_integers_too_large_for_the_column_are_null(spark):
    rows = spark.createDataFrame([("99999999999999999999",), ("2.0",), ("x",)], "t string")
    assert [r[0] for r in rows.select(integer_from_text(F.col("t"), F.lit("t"))).collect()] == [None, 2, None]


def test_repair_drops_only_the_broken_bytes(spark):
    # A deliberately corrupted made-up document: a lone 0xFF beside a genuine U+FFFD.
    text = '[{"name": "a�b'.encode() + b"\xff" + b'c"}]'
    path = "bronze/fixtures/league=1/season=2024/dt=2024-01-01/fixtures_snapshot_20240101T000000.json"
    when = dt.datetime(2024, 1, 1)
    schema = "path string, modification_time timestamp, size_bytes long, content binary, league int, season int, dt date"
    objects = spark.createDataFrame([(path, when, len(text), bytearray(text), 1, 2024, when.date())], schema)
    row = decode_documents(objects).select("utf8", F.to_json(F.col("item_array")[0]).alias("item")).first()
    assert (row.utf8, row.item) == ("repaired", '{"name":"a�bc"}')


@pytest.mark.parametrize("text", ["2.5", "2.00000000001", "200000000001e-11", "1e-3", ".5"])
def test_fractions_of_any_size_fail_the_job(spark, text):
    rows = spark.createDataFrame([(text,)], "t string")
    with pytest.raises(Exception, match="fractional value"):
        rows.select(integer_from_text(F.col("t"), F.lit("t"))).collect()


def test_whole_numbers_in_any_notation(spark):
    texts = {"2.000000000000": 2, "2.5e1": 25, "10e-1": 1, "1.5e25": None, "1e999": None, "-3.": -3, "0.0e0": 0}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select("t", integer_from_text(F.col("t"), F.lit("t"))).collect()
    assert {r[0]: r[1] for r in found} == texts


def test_kickoff_text_with_a_line_end_is_no_kickoff(spark):
    rows = spark.createDataFrame([("2021-02-27T16:00:00Z",), ("2021-02-27T16:00:00Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_kickoff(F.col("t"))).collect()] == [False, True]
