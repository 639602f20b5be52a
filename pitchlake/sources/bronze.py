"""Decoding stored bronze documents into fixture items.

A bronze object is one raw API snapshot (JSON).  Decoding happens entirely in
Spark: bytes are checked and repaired as UTF-8, parsed once into a VARIANT,
the envelope is unwrapped by its shape, and the item array is exploded with
its position so that "last item wins" deduplication can be ordered by
(path, position).  Work is per document, so it spreads over the cluster with
the objects; no document or scope is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions import columns as C
from pitchlake.schemas import INTEGER_FIELDS, ITEM_PATHS, SILVER_COLUMNS

OBJECT_KEYS = ["path", "league", "season", "dt"]


def is_data_file(path: Column) -> Column:
    """Data objects end in '.json'; anything else (a folder marker) is not data."""
    return path.endswith(".json")


def data_objects(objects: DataFrame) -> DataFrame:
    return objects.where(is_data_file(F.col("path")))


def _is_object(v: Column) -> Column:
    """True for a JSON object: only objects cast to a struct (missing fields are null)."""
    return F.try_variant_get(v, "$", "struct<`__object_probe__`: boolean>").isNotNull()


def spread(df: DataFrame, key: str = "path") -> DataFrame:
    """Hash-spread documents over the cluster, unless reading them keeps every core busy.

    JSON decoding is CPU-bound, and a store packed into a few big files would
    otherwise be decoded by a few tasks.  The number of parts follows the
    session's shuffle setting, and is at least one for each core.  A store of
    more files than that is decoded where it is read, and no raw document is
    shuffled, however large the store.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # The files are counted where they are listed; their names don't travel.
    return df if len(df._jdf.inputFiles()) >= parts else df.repartition(parts, key)


def decode_documents(objects: DataFrame) -> DataFrame:
    """One row per '.json' object: how it decodes and its item array.

    Columns: path, league, season, dt, modification_time, utf8 ('valid' or
    'repaired'), shape, status, items (count when status is 'ok') and
    ``item_array`` (array<variant>, only when status is 'ok').

    The envelope is unwrapped in stages, each projection naming what the
    next one reads, so every document is parsed and walked once.
    """
    docs = spread(data_objects(objects)).select(
        *OBJECT_KEYS, "modification_time", F.col("content").cast("string").alias("_text")
    )
    valid = F.expr("is_valid_utf8(_text)")
    # Invalid byte sequences become U+FFFD, which is then dropped, so only the
    # broken bytes disappear.  A U+FFFD that the document itself holds waits as
    # U+FDD0, a code point that no text uses.
    kept = F.replace("_text", F.lit("\ufffd"), F.lit("\ufdd0"))
    repaired = F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit(""))
    text = F.when(valid, F.col("_text")).otherwise(F.replace(repaired, F.lit("\ufdd0"), F.lit("\ufffd")))
    keys = [*OBJECT_KEYS, "modification_time"]
    s1 = docs.select(*keys, F.when(valid, "valid").otherwise("repaired").alias("utf8"), F.try_parse_json(text).alias("v"))
    # v.data when v is an object holding the key 'data' (even as null), else v.
    s2 = s1.select(*keys, "utf8", "v", F.variant_get(F.col("v"), "$.data", "variant").alias("_data"))
    s3 = s2.select(
        *keys, "utf8",
        F.col("v").isNull().alias("_invalid"),
        F.col("_data").isNotNull().alias("_has_data"),
        F.coalesce(F.col("_data"), F.col("v")).alias("_u"),
    )
    s4 = s3.select(
        *keys, "utf8", "_invalid", "_has_data",
        F.variant_get(F.col("_u"), "$.response", "variant").alias("_resp"),
        F.col("_u").try_cast("array<variant>").alias("_u_arr"),
    )
    s5 = s4.select(
        *keys, "utf8", "_invalid", "_has_data", "_u_arr",
        F.col("_resp").isNotNull().alias("_has_resp"),
        F.col("_resp").try_cast("array<variant>").alias("_resp_arr"),
    )
    shape = (
        F.when(F.col("_invalid"), F.lit(None).cast("string"))
        .when(F.col("_has_data") & F.col("_has_resp"), "data.response")
        .when(F.col("_has_data") & F.col("_u_arr").isNotNull(), "data")
        .when(~F.col("_has_data") & F.col("_has_resp"), "response")
        .when(~F.col("_has_data") & F.col("_u_arr").isNotNull(), "list")
        .otherwise("none")
    )
    s6 = s5.select(
        *keys, "utf8", "_invalid",
        shape.alias("shape"),
        (F.col("_has_resp") & F.col("_resp_arr").isNull()).alias("_null_response"),
        F.when(F.col("_has_resp"), F.col("_resp_arr")).otherwise(F.col("_u_arr")).alias("_items"),
    )
    s7 = s6.select(
        *keys, "utf8", "_invalid", "shape", "_null_response", "_items",
        F.coalesce(F.exists(F.col("_items"), lambda x: ~_is_object(x)), F.lit(False)).alias("_non_object"),
    )
    status = (
        F.when(F.col("_invalid"), "invalid_json")
        .when(F.col("_null_response"), "null_response")
        .when(F.col("_non_object"), "non_object_item")
        .otherwise("ok")
    )
    s8 = s7.select(*keys, "utf8", "shape", status.alias("status"), "_items")
    ok = F.col("status") == "ok"
    return s8.select(
        *keys,
        "utf8",
        "shape",
        "status",
        F.when(ok, F.coalesce(F.size("_items").cast("bigint"), F.lit(0).cast("bigint"))).alias("items"),
        F.when(ok, F.col("_items")).alias("item_array"),
    )


def document_audit(objects: DataFrame) -> DataFrame:
    """Decoding outcome and envelope shape of every '.json' object."""
    return decode_documents(objects).select(
        "path", "league", "season", "dt", "utf8", "shape", "status", "items"
    )


def quarantine(objects: DataFrame) -> DataFrame:
    """'.json' objects that cannot become fixture rows, with the reason."""
    return undecodable(decode_documents(objects))


def undecodable(docs: DataFrame) -> DataFrame:
    """Those of :func:`decode_documents`' documents that have no rows to give, with the reason."""
    return docs.where(F.col("status") != "ok").select(
        "path", "league", "season", "dt", F.col("status").alias("reason")
    )


def raw_items(objects: DataFrame) -> DataFrame:
    """One row per item of every decodable document: keys, position and the item."""
    return items_within(decode_documents(objects))


def items_within(docs: DataFrame) -> DataFrame:
    """One row per item of documents that :func:`decode_documents` gave."""
    # item_array is null unless the document decoded cleanly.  The outer
    # explode keeps the planner from inferring a filter on the array and
    # pushing the whole decoding below the exchange into the scan tasks;
    # the empty rows it yields are dropped right after.
    return (
        docs.select(*OBJECT_KEYS, "modification_time", F.posexplode_outer("item_array").alias("pos", "item"))
        .where(F.col("pos").isNotNull())
        .withColumn("pos", F.col("pos").cast("bigint"))
    )


def typed_items(raw: DataFrame, keep: list[str]) -> DataFrame:
    """The nineteen silver fields of each raw item, typed as silver stores them.

    Each field is extracted once, as JSON text for numbers and strings alike
    (a number keeps its written form, e.g. '2.0'), and integers are coerced
    from that text; the item is not walked again per rule.
    """
    where = F.concat(F.col("path"), F.lit(" item "), F.col("pos").cast("string"))
    fields = [n for n in SILVER_COLUMNS if n != "fixture_ts_utc"]
    step1 = raw.select(
        *keep,
        where.alias("_where"),
        *[F.try_variant_get(F.col("item"), ITEM_PATHS[n], "string").alias(f"_t_{n}") for n in fields],
    )
    out = []
    for n in fields:
        if n in INTEGER_FIELDS:
            out.append(C.integer_from_text(F.col(f"_t_{n}"), F.col("_where")).alias(n))
        else:
            out.append(F.col(f"_t_{n}").alias(n))
    typed = step1.select(*keep, *out)
    return typed.withColumn("fixture_ts_utc", C.parse_kickoff(F.col("fixture_date_utc")))


def items(objects: DataFrame) -> DataFrame:
    """Every fixture item of every decodable '.json' object, typed, not deduplicated."""
    return document_items(decode_documents(objects))


def document_items(docs: DataFrame) -> DataFrame:
    """Every fixture item, typed, of documents that :func:`decode_documents` gave."""
    return typed_items(items_within(docs), ["path", "league", "season", "dt", "modification_time", "pos"])


ITEM_COLUMNS = ["path", "league", "season", "dt", "pos"] + SILVER_COLUMNS


def bronze_items(objects: DataFrame) -> DataFrame:
    return items(objects).select(*ITEM_COLUMNS)


def kickoff_parse(objects: DataFrame) -> DataFrame:
    it = items(objects)
    return it.select(
        "path", "pos", "fixture_date_utc", "fixture_ts_utc",
        F.col("fixture_ts_utc").isNotNull().alias("parsed"),
    )


def integer_coercion_audit(objects: DataFrame) -> DataFrame:
    """Integer fields whose raw JSON value is present but not a JSON integer."""
    raw = raw_items(objects)
    where = F.concat(F.col("path"), F.lit(" item "), F.col("pos").cast("string"))
    entries = F.array(
        *[
            F.struct(F.lit(n).alias("field"), F.variant_get(F.col("item"), ITEM_PATHS[n], "variant").alias("v"))
            for n in INTEGER_FIELDS
        ]
    )
    fields = raw.select("path", "pos", F.inline(entries))
    kind = C.variant_kind(F.col("v"))
    odd = fields.where(
        F.col("v").isNotNull() & ~F.is_variant_null(F.col("v")) & ~C.is_json_integer(kind)
    )
    return odd.select(
        "path",
        "pos",
        "field",
        C.raw_json(F.col("v")).alias("raw"),
        C.coerce_integer(F.col("v"), where).alias("value"),
    )


def key_parts(objects: DataFrame) -> DataFrame:
    """Scope, date and snapshot stamp parsed from each object's path."""
    path = F.col("path")

    def segment(name: str) -> Column:
        text = F.regexp_extract(path, rf"(?:^|/){name}=([^/]*)(?:/|$)", 1)
        return F.when(text != "", text)

    stamp_text = F.regexp_extract(path, r"(?:^|/)fixtures_snapshot_(\d{8}T\d{6})\.json$", 1)
    out = objects.select(
        "path",
        F.col("league").alias("_league"),
        F.col("season").alias("_season"),
        F.col("dt").alias("_dt"),
        segment("league").try_cast("int").alias("key_league"),
        segment("season").try_cast("int").alias("key_season"),
        F.try_to_timestamp(segment("dt"), F.lit("yyyy-MM-dd")).cast("date").alias("key_dt"),
        F.try_to_timestamp(F.when(stamp_text != "", stamp_text), F.lit("yyyyMMdd'T'HHmmss")).alias("stamp"),
    )
    consistent = F.coalesce(
        (F.col("key_league") == F.col("_league"))
        & (F.col("key_season") == F.col("_season"))
        & (F.col("key_dt") == F.col("_dt")),
        F.lit(False),
    )
    return out.select("path", "key_league", "key_season", "key_dt", "stamp", consistent.alias("consistent"))
