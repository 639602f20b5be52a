"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the space by random directions, down to small leaves.  Vectors
close to a split go to both sides; how close follows from how far apart linked
vectors may lie.  A group too dense to be split stays one leaf.  Only vectors
that share a leaf of some tree are compared, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import connected_components, saved
from pitchlake.llm.simhash import local_roots

#: Vectors compared with as many others at once; larger leaves are compared in such blocks.
BLOCK = 2048


#: Random directions tried for every split, and the shares of its rows at which each may be cut.
DIRECTIONS = 8
CUTS = np.linspace(0.2, 0.8, 13)
#: A split must leave at most this share of the pairs of rows to compare; a dense group's rows mostly go to both sides.
PAIRS_LEFT = 0.8
#: Columns of leaf membership multiplied at once.
LEAF_COLUMNS = 4096


class Tree:
    """Random splits; children follow their parents, and a leaf's children are -1.

    Vectors within ``reach / 2`` of a split go to both sides, so only pairs
    more than ``reach`` apart along its direction can be parted.
    """

    def __init__(self, sample: np.ndarray, leaf_rows: int, reach: float, seed: int):
        rng = np.random.default_rng(seed)
        self.directions: list[np.ndarray] = []
        self.low, self.high, self.children = [], [], []
        todo = [np.arange(len(sample))]
        while len(self.children) < len(todo):
            rows = todo[len(self.children)]
            left, direction, cut = 1.0, np.zeros(sample.shape[1]), 0.0
            if len(rows) > leaf_rows:
                left, direction, cut = self.best_split(sample[rows], reach, rng)
            self.directions.append(direction)
            self.low.append(cut - reach / 2)
            self.high.append(cut + reach / 2)
            if left > PAIRS_LEFT:
                self.children.append(-1)
                continue
            self.children.append(len(todo))
            side = sample[rows] @ direction <= cut
            todo += [rows[side], rows[~side]]

    @staticmethod
    def best_split(points: np.ndarray, reach: float, rng: np.random.Generator) -> tuple[float, np.ndarray, float]:
        """The share of pairs that the best of some random splits leaves, its direction and its place."""
        directions = rng.normal(size=(DIRECTIONS, points.shape[1]))
        directions /= np.linalg.norm(directions, axis=1)[:, None]
        found = []
        for k, along in enumerate(np.sort(directions @ points.T, axis=1)):
            cuts = along[(CUTS * len(along)).astype(np.int64)]
            below = np.searchsorted(along, cuts + reach / 2, side="right") / len(along)
            above = 1 - np.searchsorted(along, cuts - reach / 2) / len(along)
            left = below**2 + above**2
            found.append((left.min(), k, cuts[left.argmin()]))
        left, k, cut = min(found)
        return float(left), directions[k], float(cut)

    def leaves(self, vectors: np.ndarray) -> list[list[int]]:
        """The leaves that each vector belongs to."""
        found: list[list[int]] = [[] for _ in range(len(vectors))]
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if self.children[node] < 0:
                for row in rows:
                    found[row].append(node)
            elif len(rows):
                along = vectors[rows] @ self.directions[node]
                todo.append((self.children[node], rows[along <= self.high[node]]))
                todo.append((self.children[node] + 1, rows[along >= self.low[node]]))
        return found


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, key, unit)``; vectors without a direction have a null key."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys, units = [], []
            for value in frame["vector"]:
                v = np.asarray([] if value is None else value, dtype=np.float64)
                size = np.abs(v).max(initial=0)
                good = len(v) and np.isfinite(v).all() and size > 0
                unit = v / size / np.linalg.norm(v / size) if good else None
                units.append(unit)
                keys.append(hashlib.blake2b(unit.tobytes(), digest_size=16).hexdigest() if good else None)
            yield pd.DataFrame({"id": frame["id"], "key": keys, "unit": units})

    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    return rows.mapInPandas(batches, "id long, key string, unit array<double>")


def compare(left: pd.DataFrame, right: pd.DataFrame | None, leaf: int, threshold: float) -> pd.DataFrame:
    """Links among ``left``, or between it and ``right``: each vector's count and a linked vector.

    A pair is counted in the first leaf that it shares, and nowhere else.
    """
    rows = left if right is None else pd.concat((left, right), ignore_index=True)
    width = rows["unit"].map(len).to_numpy()
    units = np.zeros((len(rows), width.max()))
    for k, unit in enumerate(rows["unit"]):
        units[k, : width[k]] = unit
    n = len(left)
    a, b = np.arange(n), np.arange(0 if right is None else n, len(rows))
    near = (units[a] @ units[b].T >= threshold) & (width[a][:, None] == width[b])
    if right is None:
        near = np.triu(near, 1)
    a, b, near = a[near.any(axis=1)], b[near.any(axis=0)], near[near.any(axis=1)][:, near.any(axis=0)]
    near &= ~share_earlier(rows["leaves"].to_numpy(), a, b, leaf)
    copies, links = rows["copies"].to_numpy(), np.zeros(len(rows), dtype=np.int64)
    links[a] += near @ copies[b]
    links[b] += near.T @ copies[a]
    i, j = np.nonzero(near)
    root = local_roots(len(rows), iter([(a[i], b[j])]))
    linked = links > 0
    ids = rows["first"].to_numpy()
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "links": links[linked]})


def share_earlier(leaves: np.ndarray, a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Whether each of the rows ``a`` shares a leaf before ``leaf`` with each of ``b``."""
    shared = np.zeros((len(a), len(b)), dtype=bool)
    rows = np.union1d(a, b)
    if not len(rows):
        return shared
    own = np.repeat(rows, [len(leaves[k]) for k in rows])
    value = np.concatenate([leaves[k] for k in rows])
    own, value = own[value < leaf], value[value < leaf]
    _, column, many = np.unique(value, return_inverse=True, return_counts=True)
    common = np.cumsum(many > 1) - 1
    own, column = own[many[column] > 1], common[column[many[column] > 1]]
    for at in range(0, int((many > 1).sum()), LEAF_COLUMNS):
        part = (column >= at) & (column < at + LEAF_COLUMNS)
        member = np.zeros((len(leaves), min(LEAF_COLUMNS, int(column.max()) + 1 - at)), dtype=np.float32)
        member[own[part], column[part] - at] = 1
        shared |= member[a] @ member[b].T > 0
    return shared


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    trees: int = 10,
    leaf_rows: int = 500,
    overlap: float = 0.6,
    sample_rows: int = 20_000,
    seed: int = 11,
) -> DataFrame:
    """``(id, n_links, component)`` of every vector, linked where the cosine is at least ``threshold``.

    The trees are fitted on at most ``sample_rows`` distinct vectors, in the
    order of a hash; every vector is then put into their leaves.  Where a tree
    splits, its sides overlap by ``overlap`` times the distance that two vectors
    at the threshold typically have along a random direction.  Equal
    vectors are compared once and counted as often as they occur.  Null and
    zero vectors, and those with null or non-finite components, link with
    nothing; vectors of different lengths don't link.  ``component`` is the
    smallest id reachable over links.  Ids are unique and not null.
    """
    units = saved(unit_vectors(vectors, id_col, vector_col), "units")
    entries = saved(
        units.where("key is not null")
        .groupBy("key")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("unit").alias("unit")),
        "vectors",
    )
    total = entries.count()
    sample = [np.array(r.unit) for r in entries.orderBy("key").limit(sample_rows).select("unit").toLocalIterator()]
    width = max(map(len, sample), default=1)
    points = np.zeros((len(sample), width))
    for k, v in enumerate(sample):
        points[k, : len(v)] = v
    leaf_sample = max(8, leaf_rows * len(sample) // max(total, 1))
    reach = overlap * np.sqrt(max(0.0, 2 - 2 * threshold) / width)
    forest = [Tree(points, leaf_sample, reach, seed + k) for k in range(trees)]
    base = np.cumsum([0] + [len(t.children) for t in forest])
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def place(frame: pd.Series) -> pd.Series:
        block = np.zeros((len(frame), width))
        for k, v in enumerate(frame):
            block[k, : min(width, len(v))] = v[:width]
        found = [t.leaves(block) for t in shared.value]
        return pd.Series([[int(base[t] + x) for t, own in enumerate(row) for x in own] for row in zip(*found, strict=True)])

    placed = saved(entries.withColumn("leaves", F.pandas_udf(place, "array<long>")("unit")), "leaves")
    members = placed.select("*", F.explode("leaves").alias("leaf"))
    # The leaves are as many as the sample gives, whatever the input; so their sizes fit every task.
    sizes = members.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    member = members.join(F.broadcast(sizes), "leaf").withColumn(
        "block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = member.select("leaf", "block", "first", "copies", "unit", "leaves", other).select(
        "*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )

    def search(key: tuple[int, int, int], frame: pd.DataFrame) -> pd.DataFrame:
        leaf, i, j = key
        if i == j:
            return compare(frame, None, leaf, threshold)
        left, right = frame[frame["block"] == i], frame[frame["block"] == j]
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
        return compare(left, right, leaf, threshold)

    found = saved(pairs.groupBy("leaf", "i", "j").applyInPandas(search, "a long, b long, links long"), "links")
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b"))
    grouped = (
        entries.drop("unit")
        .join(links, F.col("first") == F.col("a"), "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .select(
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component"),
        )
    )
    return (
        units.drop("unit")
        .join(grouped, "key", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
