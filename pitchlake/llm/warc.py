"""A content-addressed WARC archive in two tables.

``payloads`` holds the bytes of each distinct payload once, under its SHA-256
digest; ``records`` holds every record's exact header and which payload it
belongs to.  A join gives the original records back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEX_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers have it: each 20 bits are four characters."""
    parts = [F.conv(F.substring(F.sha1(payload), 1 + 5 * k, 5), 16, 32) for k in range(8)]
    return F.translate(F.concat(*(F.lpad(p, 4, "0") for p in parts)), *HEX_BASE32)


@dataclass(frozen=True)
class Archive:
    """The two tables of an archive under one folder."""

    folder: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{name}")


def record_id(page: Column) -> Column:
    """A record's urn:uuid, made from the page's id."""
    h = F.md5(F.concat(F.lit("page:"), page.cast("string")).cast("binary"))
    cuts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, crawled: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> Archive:
    """Archive ``pages(page_id, url, html)``, one record each, into the new folder ``folder``.

    A null page has an empty payload.  Of the records with equal payloads of
    at least ``min_bytes`` bytes, the one with the largest page id is the
    response and the others revisit it; smaller payloads are responses each.
    ``crawled`` is the date in every header.  A page without an id and a
    repeated row are responses of their own.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"[\r\n]", "").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    marked = rows.select(
        "page_id",
        "url",
        F.sha2("payload", 256).alias("key"),
        base32_sha1(F.col("payload")).alias("digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
    )
    first = marked.groupBy("key").agg(F.max("page_id").alias("first"))
    own = F.col("payload_bytes") < min_bytes
    linked = marked.join(first, "key").withColumn("response", F.when(own, F.col("page_id")).otherwise(F.col("first")))
    revisit = F.coalesce(F.col("response") != F.col("page_id"), F.lit(False))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("payload_bytes"),
        F.lit(CRLF * 2),
    )
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Record-ID: "),
        record_id(F.col("page_id")),
        F.lit(f"{CRLF}WARC-Date: {crawled}{CRLF}WARC-Target-URI: "),
        F.col("url"),
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(
            revisit,
            F.concat(
                F.lit(f"{CRLF}WARC-Profile: {PROFILE}{CRLF}WARC-Refers-To: "), record_id(F.col("response"))
            ),
        ).otherwise(""),
        F.lit(f"{CRLF}Content-Type: application/http; msgtype=response{CRLF}Content-Length: "),
        block,
        F.lit(CRLF * 2),
        http,
    )
    linked.select(
        "page_id",
        "key",
        F.when(revisit, F.col("response")).alias("refers_to"),
        header.alias("header"),
    ).write.parquet(f"{folder}/records")
    rows.select(F.sha2("payload", 256).alias("key"), "payload").dropDuplicates(["key"]).write.parquet(
        f"{folder}/payloads"
    )
    return Archive(folder)


def read_records(spark: SparkSession, archive: Archive) -> DataFrame:
    """``(page_id, header, payload, refers_to)`` of every record, revisits with the payload they refer to.

    A payload whose bytes don't have the digest it is stored under fails the job.
    """
    payloads = archive.read(spark, "payloads").withColumn(
        "payload",
        F.when(F.sha2("payload", 256) == F.col("key"), F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("key"))).cast("binary")
        ),
    )
    return archive.read(spark, "records").join(payloads, "key", "left").drop("key")


def record_bytes(records: DataFrame) -> DataFrame:
    """``(page_id, record)``: each record's bytes as they stand in a WARC file."""
    body = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    whole = F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n"))
    return records.select("page_id", whole.alias("record"))
