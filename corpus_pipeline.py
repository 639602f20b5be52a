"""Turns raw documents into packed training sequences.

Each stage reads what the one before it has kept.  Toxic documents, all but
one of near-identical ones and those that hold benchmark passages are
dropped; personal data is masked; the rest is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import decontamination, packing, pii, simhash, toxicity
from pitchlake.llm.common import saved, table

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored below ``TOXIC_FROM`` by a model of the stored labels."""
    model = toxicity.train_toxicity(docs, table(spark, folder, "labels"))
    return toxicity.toxicity_scores(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-identical fingerprints."""
    groups = simhash.simhash_groups(docs, shingle_words=3, max_bits=3)
    copies = saved(groups.where("id <> component").select(F.col("id").alias("doc_id")), "copies")
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item, up to a fifth of its words edited."""
    return decontamination.decontaminated(docs, table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data and credentials replaced by their kind; ``n_chars`` follows the text."""
    clean = pii.redact_pii(docs, pii.train_pii(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces, their token ids and their places in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Token ids take room in the workers that packing alone gives to its words.
    return packing.packed_documents(docs, tokenizer, capacity=4096, with_ids=True, cached_words=100_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
