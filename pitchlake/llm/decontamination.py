"""Finds benchmark passages in documents, small edits included.

A passage that was edited in at most a fifth of its words still has runs of
untouched words.  Where a document has such a run, windows of the benchmark
item's size are laid over it, shifted by as many words as edits may have added
or removed before the run.  The CGK random walk turns item and window into
strings in which few edits are few differing positions; sampled positions
serve as hash keys, from as many walks as an item of that length needs for the
wanted recall, and the edit distance decides on windows that share a key.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import saved

#: Scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
#: Words; where a script has no spaces, each character is one.
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
#: Untouched words in a row that every accepted match has, and by which windows are placed.
ANCHOR_WORDS = 3
KEYS_A_WALK = 64
KEY_POSITIONS = 3
#: Made-up matches at the edit limit on which the walks that a length needs are counted.
TRIALS = 1000
#: Items compared with the documents in one pass.
ITEM_BLOCK = 4096
#: Windows embedded at once.
WINDOW_BATCH = 20_000


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Well-mixed 64-bit hashes of integers."""
    x = values.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def walk(words: np.ndarray, walk_seed: int, steps: int) -> np.ndarray:
    """The CGK embedding of each row of word numbers, padded with -1.

    At every step the current word is written down, and a random bit for
    (step, word) says whether to move on to the next one.  Equal stretches
    keep two walks together, and after an edit they soon meet again.
    """
    rows = np.arange(len(words))
    padded = np.column_stack((words, np.full(len(words), -1)))
    at, out = np.zeros(len(words), dtype=np.int64), np.empty((len(words), steps), dtype=np.int64)
    for step in range(steps):
        now = padded[rows, at]
        out[:, step] = now
        move = mixed(now + 2, walk_seed * 100_003 + step) & np.uint64(1)
        at = np.minimum(at + move.astype(np.int64), words.shape[1])
    return out


def share_key(item: np.ndarray, windows: np.ndarray, seed: int) -> np.ndarray:
    """Which windows agree with ``item`` in all positions of one of a walk's keys."""
    steps = 2 * len(item)
    same = walk(np.vstack((item, windows)), seed, steps)
    same = same[1:] == same[0]
    picks = mixed(np.arange(KEYS_A_WALK * KEY_POSITIONS), 31 * seed + 7) % np.uint64(steps)
    return same[:, picks.astype(np.int64)].reshape(-1, KEYS_A_WALK, KEY_POSITIONS).all(axis=2).any(axis=1)


def edited_windows(size: int, similarity: float, rows: int, seed: int) -> np.ndarray:
    """Windows on random edits of the item 1, 2, ... ``size``, as many edits as ``similarity`` allows; 0 is a foreign word."""
    rng = np.random.default_rng(seed)
    edits = int(size * (1 - similarity) + 1e-9)
    out = np.zeros((rows, size), dtype=np.int64)
    for row in out:
        kind = np.zeros(size, dtype=np.int64)
        # Mostly replaced words, some removed ones and some with a foreign word before them.
        kind[rng.choice(size, edits, replace=False)] = rng.choice([1, 1, 1, 2, 3], edits)
        words = np.where(kind == 1, 0, np.arange(1, size + 1))
        words = np.insert(words[kind != 2], np.flatnonzero(kind[kind != 2] == 3), 0)[:size]
        row[: len(words)] = words
    return out


@functools.cache
def walks_needed(size: int, similarity: float, recall: float) -> int:
    """How many walks find a share ``recall`` of an item's matches at the edit limit.

    Counted on made-up matches, of which only half as many may be missed, so
    that chance in them does no harm.
    """
    item, left, walks = np.arange(1, size + 1), edited_windows(size, similarity, TRIALS, size), 0
    while len(left) > TRIALS * (1 - recall) / 2:
        left = left[~share_key(item, left, walks)]
        walks += 1
    return walks


def start_distances(item: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For each start in ``room``, the edit distance of ``item`` to the closest window from there."""
    line, steps = np.zeros(len(room) + 1, dtype=np.int64), np.arange(len(room) + 1)
    for i, word in enumerate(item[::-1], 1):
        best = np.concatenate(([i], np.minimum(line[1:] + 1, line[:-1] + (room[::-1] != word))))
        line = np.minimum.accumulate(best - steps) + steps
    return line[::-1]


def best_end(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """The start of ``window`` closest to ``item``: its edit distance and its length."""
    line = np.arange(len(window) + 1)
    steps = np.arange(len(window) + 1)
    for i, word in enumerate(item, 1):
        best = np.concatenate(([i], np.minimum(line[1:] + 1, line[:-1] + (window != word))))
        line = np.minimum.accumulate(best - steps) + steps
    similarity = 1 - line / np.maximum(len(item), np.maximum(steps, 1))
    end = int(np.argmax(similarity))
    return int(line[end]), end


@dataclass(frozen=True)
class Items:
    """Benchmark items as word numbers, with their anchors and the keys of their walks."""

    ids: np.ndarray
    number: dict[str, int]
    words: list[np.ndarray]
    anchors: np.ndarray
    anchor_item: np.ndarray
    anchor_at: np.ndarray
    similarity: float
    min_words: int
    walks: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int, str]], min_words: int, similarity: float, recall: float = 0.99) -> Items:
        number: dict[str, int] = {}
        ids, words, anchors = [], [], []
        for item, text in rows:
            found = [number.setdefault(w, len(number) + 1) for w in WORD.findall((text or "").lower())]
            if len(found) >= ANCHOR_WORDS:
                codes = cls.codes(np.array(found))
                anchors += [(code, len(ids), at) for at, code in enumerate(codes.tolist())]
                ids.append(item)
                words.append(np.array(found, dtype=np.int64))
        anchors.sort()
        code, owner, at = zip(*anchors, strict=True) if anchors else ((), (), ())
        as_array = [np.array(x, dtype=t) for x, t in ((code, np.uint64), (owner, np.int64), (at, np.int64))]
        # Lengths are rounded up to a few, as longer items need more walks.
        steps = [math.ceil(1.2 ** math.ceil(math.log(len(w), 1.2) - 1e-9)) for w in words]
        walks = np.array([walks_needed(n, similarity, recall) for n in steps], dtype=np.int64)
        return cls(np.array(ids, dtype=np.int64), number, words, *as_array, similarity, min_words, walks)

    @staticmethod
    def codes(numbers: np.ndarray) -> np.ndarray:
        """A hash of every run of ``ANCHOR_WORDS`` words."""
        n = max(0, len(numbers) - ANCHOR_WORDS + 1)
        code = np.zeros(n, dtype=np.uint64)
        for k in range(ANCHOR_WORDS):
            code = mixed(code + numbers[k : k + n].astype(np.uint64), k)
        return code

    def windows(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, start) of the windows to compare in a document given as word numbers, 0 for foreign words."""
        n = len(numbers) - ANCHOR_WORDS + 1
        if n <= 0 or not len(self.anchors):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        known = numbers > 0
        places = np.flatnonzero(np.logical_and.reduce([known[k : k + n] for k in range(ANCHOR_WORDS)]))
        runs = np.stack([numbers[places + k] for k in range(ANCHOR_WORDS)])
        code = np.zeros(len(places), dtype=np.uint64)
        for k in range(ANCHOR_WORDS):
            code = mixed(code + runs[k].astype(np.uint64), k)
        low, high = np.searchsorted(self.anchors, code), np.searchsorted(self.anchors, code, side="right")
        many = high - low
        place = np.repeat(places, many)
        entry = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        start = np.maximum(place - self.anchor_at[entry], 0)
        item = self.anchor_item[entry]
        # Each edit spoils at most ANCHOR_WORDS of an item's runs, so a true match keeps all the others.
        enough = np.bincount(item, minlength=len(self.words))[item] >= self.needed[item]
        code = np.unique(item[enough] * len(numbers) + start[enough])
        return code // len(numbers), code % len(numbers)

    @functools.cached_property
    def edits(self) -> np.ndarray:
        """How many edits a match of each item can have; short items have to match exactly."""
        length = np.array([len(w) for w in self.words])
        edits = np.floor(length / self.similarity * (1 - self.similarity) + 1e-9).astype(np.int64)
        return np.where(length < self.min_words, 0, edits)

    @functools.cached_property
    def needed(self) -> np.ndarray:
        """How many runs of words a text must share with each item to be able to match it."""
        length = np.array([len(w) for w in self.words])
        return np.maximum(length - ANCHOR_WORDS + 1 - ANCHOR_WORDS * self.edits, 1)

    def alike(self, numbers: np.ndarray, one: int, starts: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Which parts of a document have a window that shares a key of sampled walk positions with an item."""
        item = self.words[one]
        padded = np.append(numbers, np.full(len(item), -1))
        found = np.zeros(part[-1] + 1, dtype=bool)
        for seed in range(self.walks[one]):
            left = np.flatnonzero(~found[part])
            if not len(left):
                break
            for at in range(0, len(left), WINDOW_BATCH):
                rows = left[at : at + WINDOW_BATCH]
                windows = padded[starts[rows][:, None] + np.arange(len(item))]
                found[part[rows[share_key(item, windows, seed)]]] = True
        return found

    def best_place(self, numbers: np.ndarray, one: int, first: int, last: int) -> tuple[float, int, int]:
        """(similarity, -start, end) of the window most like an item that starts from ``first`` to ``last``."""
        item, edits = self.words[one], int(self.edits[one])
        most = len(item) + edits
        distances = start_distances(item, numbers[first : last + most])[: last - first + 1]
        best = (0.0, 0, 0)
        for k in np.argsort(distances, kind="stable").tolist():
            if distances[k] > edits or 1 - distances[k] / most < best[0] or best[0] == 1:
                break
            at = first + k
            distance, size = best_end(item, numbers[at : at + most])
            best = max(best, (1 - distance / max(len(item), size), -at, at + size))
        return best

    def matches(self, text: str | None) -> Iterator[tuple[int, int, int, float]]:
        """(item id, start, end, similarity) of each item found in a text, in words; its best place only."""
        words = WORD.findall((text or "").lower())
        numbers = np.array([self.number.get(w, 0) for w in words], dtype=np.int64)
        item, start = self.windows(numbers)
        if not len(item):
            return
        for one in np.unique(item).tolist():
            shifts = np.arange(-self.edits[one], self.edits[one] + 1)
            starts = np.unique(np.clip(start[item == one][:, None] + shifts, 0, len(numbers) - 1))
            part = np.cumsum(np.diff(starts, prepend=starts[0]) > 1)
            near = np.flatnonzero(self.alike(numbers, one, starts, part))
            ranges = [(int(starts[part == k][0]), int(starts[part == k][-1])) for k in near]
            score, at, end = max((self.best_place(numbers, one, *r) for r in ranges), default=(0.0, 0, 0))
            if score >= self.similarity:
                yield int(self.ids[one]), -at, end, score


def contaminated(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, min_words: int = 8, recall: float = 0.99
) -> DataFrame:
    """``(doc_id, item_id, start_word, end_word, similarity)`` of benchmark items in documents.

    Similarity is one less the edit distance over the longer word count.  Of
    the matches that are just similar enough, a share ``recall`` is found.  An
    item that occurs more than once in a document is reported at its best
    place.  Items of fewer than ``min_words`` words have to occur exactly; those
    of one or two words, which any text may hold, match nothing, nor do null
    texts.  The items, a fixed query set, are taken in blocks, each compared
    with all documents.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        built = Items.build([tuple(r) for r in rows], min_words, similarity, recall)
        known = docs.sparkSession.sparkContext.broadcast(built)

        def search(frames: Iterator[pd.DataFrame], known=known) -> Iterator[pd.DataFrame]:
            names = ["doc_id", "item_id", "start_word", "end_word", "similarity"]
            for frame in frames:
                pairs = zip(frame["id"], frame["text"], strict=True)
                yield pd.DataFrame([(doc, *m) for doc, text in pairs for m in known.value.matches(text)], columns=names)

        part = texts.mapInPandas(search, "doc_id long, item_id long, start_word long, end_word long, similarity double")
        found = part if found is None else found.union(part)
    return found


def decontaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, min_words: int = 8) -> DataFrame:
    """The documents without any benchmark item in them; a row without an id stays."""
    found = saved(contaminated(docs, benchmark, similarity, min_words).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti")
