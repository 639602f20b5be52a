"""Scores texts with a hierarchical Pitman-Yor language model.

Words are customers of restaurants.  There is one restaurant for every word
that comes before another; all send a customer for every new table to one
parent, and the parent's new tables are drawn from a uniform choice of words.
Who sits where is sampled in sweeps, and the tables of several sweeps are
averaged.

Every pair of words that follow each other is counted, whatever their
frequency.  The pairs are dealt out to parts of bounded size: those after a
rare word stay together, those after a frequent one are spread by their second
word.  Only figures on the most frequent words are sent to all tasks; those on
the others are found by joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.common import saved

BASE_COUNT = 0.1
#: Texts and bytes that are taken apart at once, and word pairs of a part.
SLICE_TEXTS, SLICE_BYTES, PART_PAIRS = 4096, 4_000_000, 500_000
#: Texts are scored in so many portions, as the pairs of all of them would fill the disks at once.
PORTIONS = 4
#: Stored results are compressed well, shuffle files go once one is written, and tasks hold few texts at a time.
FRUGAL = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Jobs started meanwhile take little disk and memory by the way."""
    before = {key: spark.conf.get(key) for key in FRUGAL}
    try:
        for key, value in FRUGAL.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    with frugal(df.sparkSession):
        return saved(df, name)


def packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, which compress far better than whole values."""
    return np.ascontiguousarray(values.view("u1").reshape(-1, values.itemsize).T).tobytes()


def unpacked(cells: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [
        np.ascontiguousarray(np.frombuffer(cell.as_buffer(), "u1").reshape(size, -1).T).view(kind).ravel()
        for cell in cells
    ]


def joined(arrays: list[np.ndarray], kind: str) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *arrays])


def packed_pairs(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> list[bytes]:
    """Pairs in order of their contexts, of which only the steps are kept."""
    return [packed(np.diff(context, prepend=0)), packed(word), packed(n)]


def unpacked_pairs(row: pa.RecordBatch | pa.Table, kind: str = "i8") -> tuple[list[np.ndarray], ...]:
    return [np.cumsum(c) for c in unpacked(row["context"], "i8")], unpacked(row["word"], "i8"), unpacked(row["n"], kind)


def pairs_of(row: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    """Contexts, words and counts of the pairs in all rows."""
    return tuple(joined(c, "i8") for c in unpacked_pairs(row))


def digests(words: pa.Array) -> np.ndarray:
    """A negative 64-bit number for each word; that any two of a billion words share theirs has a chance of 5 %."""
    found = pd.util.hash_array(words.cast(pa.binary()).to_numpy(zero_copy_only=False), categorize=False)
    return (found | np.uint64(1 << 63)).view("i8")


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of some texts at a time: the first text, the distinct digests, each word's place there, and its text.

    Words lie between ASCII white space, A to Z in lower case.  An empty word
    ends every text, so it also comes before the first word of the next.
    """
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype("i8"))
    start = 0
    while start < len(texts):
        room = sizes[start - 1] + SLICE_BYTES if start else SLICE_BYTES
        stop = min(max(int(np.searchsorted(sizes, room)), start + 1), start + SLICE_TEXTS, len(texts))
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(start, stop - start)))
        words, text = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
        there = pc.greater(pc.binary_length(words), 0)
        coded = words.filter(there).dictionary_encode()
        text = text[there.to_numpy(zero_copy_only=False)]
        names = np.append(digests(coded.dictionary), END)
        order = np.argsort(names)
        rank = np.empty(len(names), "i8")
        rank[order] = np.arange(len(names))
        ends = np.cumsum(np.bincount(text, minlength=stop - start) + 1) - 1
        place = np.full(len(text) + stop - start, rank[-1])
        place[np.arange(len(text)) + text] = rank[coded.indices.to_numpy()]
        yield start, names[order], place, np.searchsorted(ends, np.arange(len(place)))
        start = stop


#: The digest of the empty word that ends every text.
END = int(digests(pa.array([""]))[0])


def mixed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A 64-bit key of each pair."""
    key = context.view("u8") * np.uint64(0x9E3779B97F4A7C15)
    key = (key ^ (key >> np.uint64(29))) + word.view("u8") * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return key ^ (key >> np.uint64(31))


def seat(customers: np.ndarray, pull: np.ndarray, growth: np.ndarray, discount: float, rng) -> np.ndarray:
    """Tables that each dish's customers open when they sit down one after the other.

    With ``i`` seated at ``t`` tables, the next one opens a table with weight
    ``pull + growth * t`` and joins one with weight ``i - discount * t``.
    These weights hardly change within a twentieth of those seated, so that
    many come in at once; the first forty sit down one by one.
    """
    tables, seated = np.ones(len(customers)), 1
    active = np.flatnonzero(customers > 1)
    while len(active):
        t = tables[active]
        opens = pull[active] + growth[active] * t
        chance = opens / (seated - discount * t + opens)
        if seated < 40:
            coming = 1
            tables[active] += rng.random(len(active)) < chance
        else:
            coming = seated // 20
            tables[active] += rng.binomial(np.minimum(coming, customers[active] - seated).astype("i8"), chance)
        seated += coming
        active = active[customers[active] > seated]
    return tables


def discount_of(ones: float, twos: float) -> float:
    """The discount that counts of things seen once and twice suggest."""
    return float(np.clip(ones / max(ones + 2 * twos, 1), 0.1, 0.95))


@dataclass
class LanguageModel:
    """Figures on the whole corpus and on its frequent words, which are numbered by the order of their digests."""

    known: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    parts: int
    strength: float
    seed: int
    discount: float = 0.5
    root_discount: float = 0.5
    #: What each kept sweep started from: the words' chances in the parent, and the tables of each restaurant.
    starts: list[tuple[int, np.ndarray, np.ndarray]] = field(default_factory=list)
    opened: np.ndarray | None = None
    sent: np.ndarray | None = None
    root_sizes: np.ndarray | None = None
    root_tables: np.ndarray | None = None
    all_sent: float = 0.0
    all_root_tables: float = 0.0

    def numbered(self, names: np.ndarray) -> np.ndarray:
        """The numbers of frequent words; others keep their digests, which are negative."""
        at = np.minimum(np.searchsorted(self.known, names), max(len(self.known) - 1, 0))
        return np.where(self.known[at] == names, at, names) if len(self.known) else names

    def part(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Where a pair belongs: after a rare word by that one, after a frequent one by both."""
        return (mixed(context, np.where(context < 0, 0, word)) % np.uint64(self.parts)).astype("i4")

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the smoothed share of words with these counts."""
        return np.log10((counts + BASE_COUNT) / (self.tokens + BASE_COUNT * (self.distinct + 1)))

    def parent(self, sent: np.ndarray) -> np.ndarray:
        """A word's chance in the parent restaurant, by the tables that it has in all others."""
        own = np.interp(sent, self.root_sizes, self.root_tables)
        spare = (self.strength + self.root_discount * self.all_root_tables) / (self.distinct + 1)
        return (sent - self.root_discount * own + spare) / (self.strength + self.all_sent)

    def seated(self, part: int, pairs: tuple, start: tuple[int, np.ndarray, np.ndarray]) -> np.ndarray:
        """Tables of each of a part's pairs (context, word, n), in order of their contexts, in one sweep."""
        context, word, n = pairs
        sweep, parent, opened = start
        tables = np.ones(len(n))
        many = np.flatnonzero(n > 1)
        dishes = np.diff(np.flatnonzero(np.append(np.diff(context, prepend=context[:1]) != 0, True)), prepend=0)
        others = np.repeat(dishes, dishes)[many].astype(float)
        frequent = context[many] >= 0
        others[frequent] = opened[context[many][frequent]]
        share = parent[np.where(word[many] < 0, len(self.known), word[many])]
        rng = np.random.default_rng([self.seed, sweep, part])
        pull = (self.strength + self.discount * np.maximum(others - 1, 0)) * share
        tables[many] = seat(n[many], pull, self.discount * share, self.discount, rng)
        return tables

    def tables(self, part: int, pairs: tuple) -> np.ndarray:
        """Tables of each of a part's pairs, summed over the kept sweeps."""
        return np.sum([self.seated(part, pairs, start) for start in self.starts], axis=0)

    def grow_root(self, sent: np.ndarray, words: np.ndarray, rng) -> None:
        """Seat the parent's customers: ``words`` words have ``sent`` of them each.

        Words with as many customers are alike, so one seating by size serves them all.
        """
        sizes = np.unique(np.geomspace(1, max(sent.max(initial=1), 2), 400).astype("i8")).astype(float)
        pull = np.full(len(sizes), self.root_discount)
        own = [seat(sizes, pull, np.zeros(len(sizes)), self.root_discount, rng) for _ in range(32)]
        self.root_sizes, self.root_tables = np.append(0, sizes), np.append(0, np.mean(own, axis=0))
        self.all_sent = float((sent * words).sum())
        self.all_root_tables = float((np.interp(sent, self.root_sizes, self.root_tables) * words).sum())


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` of every word of ``texts(text)``, by its digest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, names, place, _ in slices(batch["text"]):
                n = np.bincount(place, minlength=len(names))
                yield pa.RecordBatch.from_arrays([pa.array(names[n > 0]), pa.array(n[n > 0])], ["word", "n"])

    counted = texts.select("text").mapInArrow(count, "word long, n long")
    return stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def count_pairs(texts: DataFrame, model) -> DataFrame:
    """One row for each part of the pairs of ``texts(text)``: contexts, words and counts, in order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value
        for batch in batches:
            for _, names, place, _ in slices(batch["text"]):
                code = np.sort(np.append(int(np.searchsorted(names, END)), place[:-1]) * len(names) + place)
                first = np.flatnonzero(np.diff(code, prepend=-1))
                n, names = np.diff(first, append=len(code)), own.numbered(names)
                context, word = names[code[first] // len(names)], names[code[first] % len(names)]
                part = own.part(context, word)
                order = np.argsort(part, kind="stable")
                edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
                rows = [order[a:b] for a, b in zip(edges, edges[1:], strict=False)]
                columns = zip(*[packed_pairs(context[row], word[row], n[row]) for row in rows], strict=True)
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array(part[order][edges[:-1]])}
                    | {k: pa.array(v, pa.binary()) for k, v in zip(("context", "word", "n"), columns, strict=True)}
                )

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        context, word, n = pairs_of(table)
        order = np.lexsort((word, context))
        context, word, n = context[order], word[order], n[order]
        first = np.flatnonzero(np.append(True, (np.diff(context) != 0) | (np.diff(word) != 0)))
        n = np.add.reduceat(n, first)
        row = [key[0].as_py(), *packed_pairs(context[first], word[first], n), int((n == 1).sum()), int((n == 2).sum())]
        return pa.Table.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

    names = ["part", "context", "word", "n", "ones", "twos"]
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    counted = texts.select("text").mapInArrow(count, "part int, context binary, word binary, n binary")
    schema = "part int, context binary, word binary, n binary, ones long, twos long"
    return stored(counted.groupBy("part").applyInArrow(merge, schema), "restaurants")


def sweep_tables(restaurants: DataFrame, model, start: tuple | None) -> tuple[np.ndarray, np.ndarray]:
    """Tables opened after each frequent word, and those for each; the last are those for all rare words.

    Without a ``start``, every pair has one table.
    """
    size = len(model.value.known) + 1
    shared = restaurants.sparkSession.sparkContext.broadcast(start)
    blocks = np.array_split(np.arange(size), 16)

    def reseat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, sent = np.zeros(size), np.zeros(size)
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                pairs, part = pairs_of(row), row["part"][0].as_py()
                tables = model.value.seated(part, pairs, shared.value) if shared.value else np.ones(len(pairs[2]))
                opened += np.bincount(np.where(pairs[0] < 0, size - 1, pairs[0]), tables, size)
                sent += np.bincount(np.where(pairs[1] < 0, size - 1, pairs[1]), tables, size)
        found = [[packed(v[block].astype("i8")) for block in blocks] for v in (opened, sent)]
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(16), pa.int32()), "opened": found[0], "sent": found[1]})

    def add(key: tuple, table: pa.Table) -> pa.Table:
        sums = {c: [packed(np.sum(unpacked(table[c], "i8"), axis=0))] for c in ("opened", "sent")}
        return pa.Table.from_pydict({"block": pa.array([key[0].as_py()], pa.int32())} | sums)

    schema = "block int, opened binary, sent binary"
    found = restaurants.select("part", "context", "word", "n").mapInArrow(reseat, schema)
    with frugal(restaurants.sparkSession):
        found = found.groupBy("block").applyInArrow(add, schema).toArrow().sort_by("block")
    shared.unpersist()
    return tuple(joined(unpacked(found[c], "i8"), "f8") if len(found) else np.zeros(size) for c in ("opened", "sent"))


def train_language_model(
    texts: DataFrame,
    known_words: int = 200_000,
    sweeps: int = 8,
    kept_sweeps: int = 5,
    strength: float = 1.0,
    seed: int = 3,
) -> tuple[LanguageModel, DataFrame, DataFrame]:
    """The model of ``texts(text)``, the restaurants with all pairs and tables, and ``(word, n, tables)`` of rare words.

    The driver and all tasks get figures on the ``known_words`` most frequent
    words; every other word and every pair counts as well, but stays
    distributed.  In the sweeps, rare words are equally likely in the parent;
    their own tables decide in the end.
    """
    context = texts.sparkSession.sparkContext
    words = count_words(texts)
    total = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))
    ).first()
    top = words.orderBy(F.desc("n"), "word").limit(known_words).toPandas().sort_values("word")
    known, counts = top["word"].to_numpy("i8"), top["n"].to_numpy("i8")
    model = LanguageModel(known, counts, total[0], total[1], total[0] // PART_PAIRS + 1, strength, seed)
    model.root_discount = discount_of(total[2], total[3])
    restaurants = count_pairs(texts, context.broadcast(model))
    model.discount = discount_of(*restaurants.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("ones", "twos")]).first())
    shared = context.broadcast(model)

    rng = np.random.default_rng(seed)
    rare = max(total[1] - len(known), 0)
    alike = np.append(np.ones(len(known)), rare)
    opened, sent = sweep_tables(restaurants, shared, None)
    kept = []
    for sweep in range(sweeps):
        each = sent / np.maximum(alike, 1)
        model.grow_root(each, alike, rng)
        start = (sweep, model.parent(each), opened)
        opened, sent = sweep_tables(restaurants, shared, start)
        if sweep >= sweeps - kept_sweeps:
            kept.append((start, opened, sent))
    model.starts = [start for start, _, _ in kept]
    model.opened, model.sent = (np.mean([k[i] for k in kept], axis=0)[:-1] for i in (1, 2))
    shared = context.broadcast(model)

    def seat_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                pairs = pairs_of(row)
                tables = shared.value.tables(row["part"][0].as_py(), pairs)
                word, at = np.unique(pairs[1][pairs[1] < 0], return_inverse=True)
                found = np.bincount(at, tables[pairs[1] < 0], len(word)) / len(shared.value.starts)
                cells = [packed(tables[pairs[2] > 1].astype("u4")), word, found]
                columns = [pa.array([cell], kind) for cell, kind in zip(cells, types, strict=True)]
                yield pa.RecordBatch.from_arrays([row["part"], *columns], ["part", "tables", "rare", "opened"])

    types = [pa.binary(), pa.list_(pa.int64()), pa.list_(pa.float64())]
    schema = "part int, tables binary, rare array<long>, opened array<double>"
    seated = stored(restaurants.select("part", "context", "word", "n").mapInArrow(seat_all, schema), "tables")
    is_rare = F.pandas_udf(lambda w: pd.Series(shared.value.numbered(w.to_numpy()) < 0), "boolean")
    found = seated.select(F.inline(F.arrays_zip("rare", "opened"))).toDF("word", "tables")
    both = words.where(is_rare("word")).withColumn("tables", F.lit(0.0)).unionByName(found.withColumn("n", F.lit(0).cast("long")))
    others = stored(both.groupBy("word").agg(F.sum("n").alias("n"), F.round(F.sum("tables"), 3).alias("tables")), "rare-words")
    sizes = others.groupBy("tables").count().toPandas()
    model.grow_root(
        np.append(model.sent, sizes["tables"].to_numpy(float)),
        np.append(np.ones(len(known)), sizes["count"].to_numpy(float)),
        rng,
    )
    pairs = restaurants.select("part", "context", "word", "n")
    return model, pairs.join(seated.select("part", "tables"), "part"), others


def asked_pairs(docs: DataFrame, portion: int, model) -> DataFrame:
    """The pairs of a portion of ``docs(id, text)`` by part, with their texts, and a row on the texts of each slice."""
    names = ["part", "slice", "context", "word", "n", "at", "ids", "n_tokens", "n_known", "base_score"]
    longs = pa.list_(pa.int64())
    types = [pa.int32(), pa.int64(), *[pa.binary()] * 4, longs, longs, longs, pa.list_(pa.float64())]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value
        for batch in batches:
            for start, names_there, place, text in slices(batch["text"]):
                key, texts = batch["row"][start].as_py(), int(text[-1]) + 1
                numbers = own.numbered(names_there)
                known = numbers[place] >= 0
                base = np.bincount(text[known], own.base(own.counts[numbers[place[known]]]), texts).astype("f8")
                sums = [np.bincount(text, minlength=texts), np.bincount(text[known], minlength=texts), base]
                about = [key % own.parts, key, b"", b"", b"", b"", batch["id"].slice(start, texts).to_pylist(), *sums]

                before = np.append(int(np.searchsorted(names_there, END)), place[:-1])
                code = np.sort((before * len(names_there) + place) * SLICE_TEXTS + text)
                pair, at = code // SLICE_TEXTS, (code % SLICE_TEXTS).astype("u2")
                first = np.flatnonzero(np.diff(pair, prepend=-1))
                n = np.diff(first, append=len(pair)).astype("u4")
                context, word = numbers[pair[first] // len(numbers)], numbers[pair[first] % len(numbers)]
                part = own.part(context, word)
                order, visits = np.argsort(part, kind="stable"), np.repeat(part, n)
                at = at[np.argsort(visits, kind="stable")]
                edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
                stops = np.append(0, np.cumsum(n[order], dtype="i8"))[edges]
                rows = [about]
                for k in range(len(edges) - 1):
                    row = order[edges[k] : edges[k + 1]]
                    rows.append([int(part[row[0]]), key, *packed_pairs(context[row], word[row], n[row]), packed(at[stops[k] : stops[k + 1]]), *[None] * 4])
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = (
        "part int, slice long, context binary, word binary, n binary, at binary, "
        "ids array<long>, n_tokens array<long>, n_known array<long>, base_score array<double>"
    )
    own = docs.where(F.pmod(F.xxhash64("id"), F.lit(PORTIONS)) == portion)
    row = F.monotonically_increasing_id() * PORTIONS + portion
    return own.select("id", "text", row.alias("row")).mapInArrow(ask, schema)


def shares(own: LanguageModel, there: pa.Table, context: np.ndarray, word: np.ndarray):
    """What each asked pair of a part has of its own, and the share that its context leaves to the parent."""
    before, after, n = pairs_of(there)
    tables = np.ones(len(n))
    tables[n > 1] = joined(unpacked(there["tables"], "u4"), "u4") / max(len(own.starts), 1)
    keys = mixed(before, after)
    order = np.argsort(keys)
    asked = mixed(context, word)
    at = np.searchsorted(keys, asked, sorter=order)
    at = order[np.minimum(at, len(order) - 1)] if len(order) else at
    seen = keys[at] == asked if len(order) else np.zeros(len(asked), bool)
    seats = np.zeros(len(asked))
    seats[seen] = (n - own.discount * tables)[at[seen]]

    guests, opened = np.zeros(len(asked)), np.zeros(len(asked))
    frequent = context >= 0
    guests[frequent], opened[frequent] = own.counts[context[frequent]], own.opened[context[frequent]]
    rare, run = np.unique(before[before < 0], return_inverse=True)
    at = np.searchsorted(rare, context)
    there = np.flatnonzero(~frequent & (at < len(rare)))
    there = there[rare[at[there]] == context[there]]
    guests[there] = np.bincount(run, n[before < 0], len(rare))[at[there]]
    opened[there] = np.bincount(run, tables[before < 0], len(rare))[at[there]]
    return seats / (own.strength + guests), (own.strength + own.discount * opened) / (own.strength + guests)


def score_texts(docs: DataFrame, model: LanguageModel, restaurants: DataFrame, others: DataFrame) -> DataFrame:
    """``(id, n_tokens, n_known, base_score, score)`` of every row of ``docs(id, text)``.

    Scores are log10 probabilities of whole texts, each with its end; a null
    text is an empty one, and repeated rows are scored each.  Pairs are looked
    up in the part they belong to, and rare words by a join with ``others``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def answer(key: tuple, there: pa.Table, asked: pa.Table) -> pa.Table:
        own = shared.value
        (contexts, words, n), at = unpacked_pairs(asked, "u4"), unpacked(asked["at"], "u2")
        context, word = joined(contexts, "i8"), joined(words, "i8")
        seats, left = shares(own, there, context, word)
        known = word >= 0
        score = np.zeros(len(word))
        score[known] = np.log10(seats[known] + left[known] * own.parent(own.sent[word[known]]))
        edges = np.append(0, np.cumsum([len(w) for w in words]))
        rows = []
        for k, (start, stop) in enumerate(zip(edges, edges[1:], strict=False)):
            pair = np.repeat(np.arange(start, stop), n[k])
            rare = ~known[pair]
            sums = np.bincount(at[k], score[pair])
            texts = np.flatnonzero(sums)
            pair = pair[rare]
            found = [packed(texts.astype("u2")), packed(sums[texts].astype("f4"))]
            rows.append([*found, word[pair], at[k][rare].astype("i4"), seats[pair].astype("f4"), left[pair].astype("f4")])
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types]
        return pa.Table.from_arrays([asked[c].combine_chunks() for c in about] + columns, names=about + names)

    about, names = ["slice", "ids", "n_tokens", "n_known", "base_score"], ["at", "scores", "word", "text", "seats", "left"]
    types = [pa.binary(), pa.binary(), *(pa.list_(t) for t in (pa.int64(), pa.int32(), pa.float32(), pa.float32()))]
    schema = (
        "slice long, ids array<long>, n_tokens array<long>, n_known array<long>, base_score array<double>, "
        "at binary, scores binary, word array<long>, text array<int>, seats array<float>, left array<float>"
    )
    portions = []
    for portion in range(PORTIONS):
        asked = asked_pairs(docs, portion, shared).groupBy("part")
        found = restaurants.groupBy("part").cogroup(asked).applyInArrow(answer, schema)
        portions.append(stored(found, "partial-scores"))
    scored = reduce(DataFrame.unionByName, portions)

    def total(key: tuple, table: pa.Table) -> pa.Table:
        head = table.filter(pc.is_valid(table["ids"]))
        columns = [pc.list_flatten(head[c]).combine_chunks() for c in about[1:]]
        at, scores = joined(unpacked(table["at"], "u2"), "u2"), joined(unpacked(table["scores"], "f4"), "f4")
        size = len(columns[0])
        keys = [pa.array(np.full(size, key[0].as_py())), pa.array(np.arange(size, dtype="i4"))]
        return pa.Table.from_arrays([*keys, *columns, pa.array(np.bincount(at, scores, size), pa.float64())], names=flat)

    flat = ["slice", "text", "id", "n_tokens", "n_known", "base_score", "score"]
    schema = "slice long, text int, id long, n_tokens long, n_known long, base_score double, score double"
    partly = scored.select(*about, "at", "scores").groupBy("slice").applyInArrow(total, schema)

    chance = F.pandas_udf(lambda sent: pd.Series(shared.value.parent(sent.to_numpy())), "double")
    lists = F.arrays_zip("word", "text", "seats", "left")
    rest = scored.select("slice", F.inline(lists)).join(others.withColumn("chance", chance("tables")), "word", "left")
    whole = model.tokens + BASE_COUNT * (model.distinct + 1)
    unseen = F.lit(float(model.parent(np.zeros(1))[0]))
    more = rest.select(
        "slice",
        "text",
        F.lit(None).cast("long").alias("id"),
        F.lit(0).cast("long").alias("n_tokens"),
        F.col("n").isNotNull().cast("long").alias("n_known"),
        F.log10((F.coalesce("n", F.lit(0)) + BASE_COUNT) / whole).alias("base_score"),
        F.log10(F.col("seats") + F.col("left") * F.coalesce("chance", unseen)).alias("score"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return partly.unionByName(more).groupBy("slice", "text").agg(F.max("id").alias("id"), *sums).drop("slice", "text")


def perplexity(score: Column, tokens: Column) -> Column:
    """A text's perplexity from its log10 probability."""
    return F.pow(F.lit(10.0), -score / tokens)
