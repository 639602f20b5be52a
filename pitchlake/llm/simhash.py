"""SimHash near-duplicates found by joining a binary trie of fingerprints with itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import connected_components, saved

BITS = 64
#: Fingerprints that one node at the top of the trie should hold.
NODE_FINGERPRINTS = 16_384
#: Node pairs walked at once within a task.
WALK_PAIRS = 1 << 19
#: Shingles whose bits are counted at once, so that long texts need no more memory.
COUNT_SHINGLES = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text.

    A bit is set when over half of the word shingles' hashes have it.  Texts
    with fewer words than a shingle are one shingle; null and blank texts
    have fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n, counts = len(words) - width + 1, np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, COUNT_SHINGLES):
        part = words[at : at + COUNT_SHINGLES + width - 1]
        shingles = zip(*(part[k:] for k in range(width)), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is a long with the 64 bits."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = np.array([simhash(t, shingle_words) for t in frame["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": frame["id"], "fingerprint": values.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInPandas(batches, "id long, fingerprint long")


def close_pairs(a: np.ndarray, b: np.ndarray | None, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints at most ``max_bits`` apart, in batches.

    ``a`` and ``b`` are sorted and distinct; a sorted array is a trie whose
    nodes are ranges.  Pairs of nodes are walked together from the root, one
    bit a level, adding up the bits in which their branches differ, and a
    pair that exceeds ``max_bits`` is left with all below it.  Without ``b``,
    ``a`` is joined with itself, each pair once.
    """
    own = b is None
    b = a if own else b
    ones: dict[tuple[int, int], np.ndarray] = {}

    def split(which: int, tree: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
        if (which, bit) not in ones:
            set_bits = (tree >> np.uint64(bit)) & np.uint64(1)
            ones[which, bit] = np.concatenate(([0], np.cumsum(set_bits, dtype=np.int64)))
        count = ones[which, bit]
        return high - (count[high] - count[low])

    start = [np.array([x]) for x in (0, len(a), 0, len(b), 0)]
    todo = [(BITS - 1, start)]
    while todo:
        bit, (a0, a1, b0, b1, off) = todo.pop()
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            i, j = a0[single], b0[single]
            near = np.bitwise_count(a[i] ^ b[j]) <= max_bits
            near &= (i < j) if own else True
            if near.any():
                yield i[near], j[near]
            a0, a1, b0, b1, off = (x[~single] for x in (a0, a1, b0, b1, off))
        if not len(a0):
            continue
        am, bm = split(0, a, a0, a1, bit), split(0 if own else 1, b, b0, b1, bit)
        twin = (a0 == b0) & (a1 == b1) if own else np.zeros(len(a0), dtype=bool)
        children = [(a0, am, b0, bm, off), (am, a1, bm, b1, off), (a0, am, bm, b1, off + 1)]
        children.append(tuple(x[~twin] for x in (am, a1, b0, bm, off + 1)))
        a0, a1, b0, b1, off = (np.concatenate(x) for x in zip(*children, strict=True))
        live = (a1 > a0) & (b1 > b0) & (off <= max_bits)
        level = [x[live] for x in (a0, a1, b0, b1, off)]
        for at in range(0, len(level[0]), WALK_PAIRS):
            todo.append((bit - 1, [x[at : at + WALK_PAIRS] for x in level]))


def local_roots(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` positions, the smallest position that the links connect it to."""
    root = np.arange(n)
    for i, j in links:
        while True:
            x, y = root[i], root[j]
            apart = x != y
            if not apart.any():
                break
            i, j, x, y = i[apart], j[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """``(id, fingerprint, component)`` of every row of ``docs``.

    Rows link when their fingerprints differ in at most ``max_bits`` bits;
    ``component`` is the smallest id reachable over links, the row's own
    included.  Equal fingerprints are one entry of the trie, however many
    rows have them.  The upper levels of the trie are table rows, joined with
    each other where their prefixes are close enough; each joined pair is
    walked within a task, which passes on one link per connected entry, not
    every pair.  Ids must be unique and not null; null, blank and very short
    texts are rows like any other, and an empty table gives an empty result.
    """
    marked = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    entries = saved(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "entries")
    depth = max(1, min(16, (entries.count() // NODE_FINGERPRINTS).bit_length()))
    nodes = entries.groupBy(F.shiftrightunsigned("fingerprint", BITS - depth).alias("prefix")).agg(
        F.collect_list(F.struct("fingerprint", "first")).alias("entries")
    )
    masks = [m for m in range(1 << depth) if m.bit_count() <= max_bits]
    left = nodes.select(
        F.col("prefix").alias("own"),
        F.col("entries").alias("left"),
        F.explode(F.array(*map(F.lit, masks))).alias("mask"),
    )
    left = left.withColumn("prefix", F.col("own").bitwiseXOR(F.col("mask"))).where("own <= prefix")
    pairs = left.join(nodes, "prefix").select(
        F.col("left.fingerprint").alias("a"),
        F.col("left.first").alias("a_id"),
        F.when(F.col("mask") != 0, F.col("entries.fingerprint")).alias("b"),
        F.when(F.col("mask") != 0, F.col("entries.first")).alias("b_id"),
    )

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                a, ids = np.asarray(row.a, dtype=np.int64).view(np.uint64), np.asarray(row.a_id)
                order = np.argsort(a)
                a, ids, b = a[order], ids[order], None
                if row.b is not None:
                    b, others = np.asarray(row.b, dtype=np.int64).view(np.uint64), np.asarray(row.b_id)
                    order = np.argsort(b)
                    b, ids = b[order], np.concatenate((ids, others[order]))
                shift = 0 if b is None else len(a)
                links = ((i, j + shift) for i, j in close_pairs(a, b, max_bits))
                root = local_roots(len(ids), links)
                moved = root != np.arange(len(ids))
                yield pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    components = connected_components(pairs.mapInPandas(walk, "a long, b long"))
    grouped = entries.join(components, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component")
    )
    return marked.join(grouped, "fingerprint").select("id", "fingerprint", "component")
