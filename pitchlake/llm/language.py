"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of a fixed number of bytes.  Filters of several
widths run over a window, the strongest response of each is kept, and a
softmax over these gives the languages' probabilities; a text's are the mean
of its windows'.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4)
WINDOW = 128
#: Windows taken through the network at once.
BATCH = 512
UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``, the last one filled up with spaces."""
    raw = text.encode("utf-8", "surrogatepass")
    padded = raw.ljust(max(1, -(-len(raw) // WINDOW)) * WINDOW)
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """Filters by width, each (position, byte, filter), and the softmax layer."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, languages: list[str], filters: int, rng: np.random.Generator) -> ByteNetwork:
        banks = {k: rng.normal(0, 0.1, (k, 256, filters)).astype(np.float32) for k in WIDTHS}
        top = rng.normal(0, 0.1, (filters * len(WIDTHS), len(languages))).astype(np.float32)
        return cls(languages, banks, top, np.zeros(len(languages), dtype=np.float32))

    def pair_tables(self) -> dict[int, tuple[np.ndarray, np.ndarray | None]]:
        """Responses to every pair of bytes, so that a filter needs one or two lookups a position."""
        tables = {}
        for width, bank in self.filters.items():
            first = (bank[0][:, None] + bank[1][None]).reshape(65536, -1)
            rest = None if width == 2 else bank[2] if width == 3 else (bank[2][:, None] + bank[3][None]).reshape(65536, -1)
            tables[width] = first, rest
        return tables

    def responses(self, rows: np.ndarray, tables: dict, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest response in each window, and on request its position."""
        pairs = rows[:, :-1].astype(np.int32) * 256 + rows[:, 1:]
        strongest, places = [], []
        for width, (first, rest) in tables.items():
            n = WINDOW - width + 1
            found = first.take(pairs[:, :n], axis=0)
            if rest is not None:
                found += rest.take(rows[:, 2:] if width == 3 else pairs[:, 2:], axis=0)
            if where:
                places.append(found.argmax(axis=1))
            strongest.append(found.max(axis=1))
        return np.maximum(np.concatenate(strongest, axis=1), 0), places

    def probabilities(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.weights + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int, rate: float, rng: np.random.Generator) -> None:
        """Adam on the cross-entropy; only the position that won the pooling passes a gradient on."""
        parts = [*self.filters.values(), self.weights, self.bias]
        means, squares, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
        for _ in range(epochs):
            for at in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 256)):
                batch = rows[at]
                hidden, places = self.responses(batch, self.pair_tables(), where=True)
                error = self.probabilities(hidden)
                error[np.arange(len(at)), labels[at]] -= 1
                error /= len(at)
                back = (error @ self.weights.T) * (hidden > 0)
                slopes = []
                for (width, bank), place, part in zip(
                    self.filters.items(), places, np.split(back, len(WIDTHS), axis=1), strict=True
                ):
                    slope = np.zeros_like(bank)
                    for k in range(width):
                        seen = np.take_along_axis(batch, place + k, axis=1)
                        np.add.at(slope[k], (seen, np.arange(bank.shape[2])[None]), part)
                    slopes.append(slope)
                slopes += [hidden.T @ error, error.sum(axis=0)]
                step += 1
                for p, g, m, s in zip(parts, slopes, means, squares, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def classify(self, texts: list[str]) -> np.ndarray:
        """Each text's mean probabilities over all of its windows."""
        tables, total = self.pair_tables(), np.zeros((len(texts), len(self.languages)))
        cut = [windows(t) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(c) for c in cut])
        rows = np.concatenate(cut)
        for at in range(0, len(rows), BATCH):
            hidden, _ = self.responses(rows[at : at + BATCH], tables)
            np.add.at(total, owner[at : at + BATCH], self.probabilities(hidden))
        return total / np.bincount(owner, minlength=len(texts))[:, None]


def train_language(
    docs: DataFrame,
    learn: Column | None = None,
    sample_rows: int = 6_000,
    windows_a_text: int = 4,
    filters: int = 16,
    epochs: int = 4,
    seed: int = 5,
) -> ByteNetwork | None:
    """Fit the network on rows with a language, of which ``learn`` allows some.

    At most ``sample_rows`` texts are used, in the order of a hash of their
    ids, with some random windows of each.  Without any there is no network.
    """
    usable = docs.where("lang is not null and text is not null").where(F.lit(True) if learn is None else learn)
    chosen = usable.select(F.col("doc_id").alias("id")).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = docs.select(F.col("doc_id").alias("id"), "text", "lang").join(F.broadcast(chosen), "id")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for key, text, lang in zip(frame["id"], frame["text"], frame["lang"], strict=True):
                rows = windows(text)
                picks = np.random.default_rng([seed, int(key) % 2**32]).permutation(len(rows))[:windows_a_text]
                out += [(int(key), lang, rows[k].tobytes()) for k in picks]
            yield pd.DataFrame(out, columns=["id", "lang", "window"])

    sample = texts.mapInPandas(cut, "id long, lang string, window binary").toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["id", "window"])
    languages = sorted(sample["lang"].unique())
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(languages, filters, rng)
    rows = np.frombuffer(b"".join(sample["window"]), dtype=np.uint8).reshape(-1, WINDOW)
    labels = np.searchsorted(np.array(languages, dtype=object), sample["lang"].to_numpy())
    # More passes over few windows, so that small tables are learned as well.
    network.train(rows, labels, epochs * max(1, min(10, 8_000 // len(rows))), 0.01, rng)
    return network


def identify_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every document, from its whole text.

    Null texts and those without a letter are ``und`` with score 0, as is
    everything without a network.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            names, scores = np.full(len(frame), UNKNOWN, dtype=object), np.zeros(len(frame))
            rows = np.flatnonzero([t is not None and any(map(str.isalpha, t)) for t in frame["text"]])
            for at in range(0, len(rows) if network else 0, 256):
                part = rows[at : at + 256]
                found = network.classify([frame["text"].iloc[k] for k in part])
                names[part] = np.array(network.languages, dtype=object)[found.argmax(axis=1)]
                scores[part] = np.minimum(found.max(axis=1), 1)
            yield pd.DataFrame({"doc_id": frame["id"], "lang_pred": names, "score": scores})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return texts.mapInPandas(batches, "doc_id long, lang_pred string, score double")
