"""Corpus queries: each applies one operator, with production settings, to whole stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import (
    decontamination,
    embeddings,
    language,
    packing,
    pages,
    pii,
    scoring,
    simhash,
    subwords,
    toxicity,
    warc,
)
from pitchlake.llm.common import fold, table
from pitchlake.session import fresh_dir


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints differ in at most 3 bits."""
    found = simhash.simhash_groups(table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    docs, held_out = table(spark, folder, "documents"), fold(F.col("doc_id"), 4) == 2
    model = toxicity.train_toxicity(docs, table(spark, folder, "labels"), ~held_out)
    return toxicity.toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        F.when(F.col("toxicity") >= 0.3, 1).otherwise(0).alias("predicted"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_documents(table(spark, folder, "documents"), tokenizer, capacity=4096)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document: counts, spans, and a digest of the fixed patterns' spans."""
    docs = table(spark, folder, "documents")
    found = pii.find_pii(docs, pii.train_pii(docs))
    fixed = F.filter("spans", lambda s: s["kind"] != "secret")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(joined(fixed), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, up to a fifth of their words edited."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to a WARC archive and read back, with what their records say."""
    archive = warc.write_archive(table(spark, folder, "pages"), fresh_dir(spark, "archive"))
    records = warc.read_records(spark, archive)
    return records.select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest"),
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        "refers_to",
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.9 or more, with the groups that the links form."""
    found = embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"), threshold=0.9)
    return found.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled texts outside the held-out quarter."""
    docs, held_out = table(spark, folder, "documents"), fold(F.col("doc_id"), 4) == 2
    found = language.identify_language(docs, language.train_language(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = pages.extract_main_text(table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model of nine tenths of them."""
    texts = table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    model, restaurants, others = scoring.train_language_model(texts.where(fold(F.col("id"), 10) != 0))
    return scoring.score_texts(texts, model, restaurants, others).select(
        F.col("id").alias("doc_id"),
        fold(F.col("id"), 10).eqNullSafe(0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        scoring.perplexity(F.col("score"), F.col("n_tokens")).alias("perplexity"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's subword ids, begin and end ids included, and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = subwords.encoded_texts(table(spark, folder, "documents"), model)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(subwords.id_bytes(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(subwords.decoded_text(F.col("ids"), model), 256).alias("decoded_sha256"),
    )
