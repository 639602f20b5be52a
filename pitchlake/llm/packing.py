"""Packs documents into fixed-length training sequences.

Long pieces are packed by linear grouping: they are dealt into groups of
equal size, every length counts as the longest of its group, and a linear
program chooses how many sequences take which combination of these few sizes.
The actual pieces then take their groups' places, and what they leave free is
filled with the short pieces, each where it fits best.

All of this works on the count of each length, which no corpus size makes
longer than the sequence; only the resulting places are joined with the
pieces.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pitchlake.llm.common import saved

#: Words, and parts of words, in each of the two generations that a worker keeps; this bounds its memory.
CACHED_WORDS = 300_000
RANK_SALT = 256
#: Bytes of token ids after which a worker hands its pieces on.
BATCH_BYTES = 4_000_000

#: Words that lower-casing and the pattern below treat as the vocabulary does; special tokens start with "<|".
COMMON = re.compile("[!-~À-ÖØ-öø-ÿ]+")
#: Where the vocabulary splits such words, once in lower case.
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ]+")
#: The characters by which the vocabulary writes the bytes of letters outside ASCII.
AS_BYTES = {k: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(k))[0][0] for k in range(0xDF, 0x100)}


class Recent(dict):
    """What ``compute`` gives for each key, kept for keys used lately."""

    def __init__(self, compute: Callable[[Any], bytes], limit: int = CACHED_WORDS):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.before: dict[Any, bytes] = {}

    def __missing__(self, key: Any) -> bytes:
        found = self.before.get(key)
        if found is None:
            found = self.compute(key)
        if len(self) >= self.limit:
            self.before = dict(self)
            self.clear()
        self[key] = found
        return found


class WordIds(Recent):
    """The ids of a word, as little-endian 32-bit integers.

    The vocabulary's splitting never joins what white space separates, so a
    text's ids are those of its words, one after the other.  Words are UTF-8
    bytes between ASCII white space; any other white space stays in the word
    and is left to the tokenizer.

    Words of common letters are encoded by their parts, which are far fewer
    than the ways to write them with capitals and punctuation.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = CACHED_WORDS):
        super().__init__(self.encoded, limit)
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.parts = Recent(self.encoded_part, limit)

    def encoded_part(self, text: str) -> bytes:
        return np.array([t.id for t in self.model.tokenize(text.translate(AS_BYTES))], dtype="<u4").tobytes()

    def encoded(self, word: bytes) -> bytes:
        text = word.decode()
        if COMMON.fullmatch(text) and "<|" not in text:
            text = text.lower()
            return self.parts[text] if text.isalpha() else b"".join(map(self.parts.__getitem__, PARTS.findall(text)))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer_file: str, cached_words: int = CACHED_WORDS) -> WordIds:
    """The ids known to this worker, kept from task to task."""
    return WordIds(Tokenizer.from_file(tokenizer_file), cached_words)


def pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    with_ids: bool = False,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` of every document's token pieces, and their ``ids`` if wanted.

    A document is its text's ids and ``end_id``; only documents longer than
    ``capacity`` are cut.  Null and empty texts are one piece with the end id.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = word_ids(tokenizer_file, cached_words)
        end, step = int(end_id).to_bytes(4, "little"), 4 * capacity
        for frame in frames:
            rows, size = [], 0
            for doc, text in zip(frame["id"], frame["text"], strict=True):
                ids = b"".join(map(ids_of.__getitem__, (text or "").encode().split())) + end
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    row = (doc, at // step, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<i4")) if with_ids else row)
                size += len(ids)
                if size >= BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    columns = [field.split()[0] for field in schema.split(", ")]
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(batches, schema)


def best_combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Combinations of ``sizes`` and how often to use each, covering ``demand`` with the fewest sequences.

    Column generation: the program starts with one size per sequence; a
    knapsack over the current prices finds a better combination until there
    is none.
    """
    n = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(60 * n):
        uses = np.linalg.solve(basis, demand)
        prices = np.linalg.solve(basis.T, np.ones(n))
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            gains = value[room - sizes[fits]] + prices[fits]
            best = int(np.argmax(gains))
            value[room], last[room] = value[room - 1], -1
            if gains[best] > value[room] + 1e-12:
                value[room], last[room] = gains[best], fits[best]
        if value[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(n), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        change = np.linalg.solve(basis, column)
        limits = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        basis[:, int(np.argmin(limits))] = column
    uses = np.linalg.solve(basis, demand)
    return [(basis[:, k].astype(int), float(uses[k])) for k in range(n)]


class Plan:
    """Runs of sequences that are filled alike, and the places that each length has in them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = {}  # free room -> (first sequence, how many)
        self.places: list[tuple[int, int, int, int]] = []  # length, how many, first sequence, offset

    def new(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def put(self, length: int, run: tuple[int, int], used: int) -> int:
        """Place one piece in each sequence of a run; returns what is then used."""
        self.places.append((length, run[1], run[0], used))
        return used + length

    def leave(self, run: tuple[int, int], used: int) -> None:
        if run[1] and used < self.capacity:
            self.open.setdefault(self.capacity - used, []).append(run)

    def fill(self, length: int, count: int) -> None:
        """Best fit: the fullest sequences that still have room come first, new ones last."""
        while count:
            room = min((r for r in self.open if r >= length), default=None)
            if room is None:
                each = self.capacity // length
                first, many = self.new(max(1, count // each))
                room = self.capacity
            else:
                first, many = self.open[room].pop()
                if not self.open[room]:
                    del self.open[room]
            each = min(room // length, count)
            taken = min(many, count // each)
            self.leave((first + taken, many - taken), self.capacity - room)
            used = self.capacity - room
            for _ in range(each):
                used = self.put(length, (first, taken), used)
            self.leave((first, taken), used)
            count -= each * taken


def plan_places(counts: dict[int, int], capacity: int, groups: int = 8, small: float = 0.25) -> Plan:
    """Pack ``counts`` of lengths; lengths up to ``small`` of the capacity only fill gaps."""
    plan, left = Plan(capacity), dict(counts)
    if full := left.pop(capacity, 0):
        plan.put(capacity, plan.new(full), 0)
    large = np.array(sorted((x for x in left if x > small * capacity), reverse=True), dtype=int)
    if len(large):
        amounts = np.array([left[x] for x in large])
        group = np.minimum((np.cumsum(amounts) - amounts) * groups // amounts.sum(), groups - 1)
        names = np.unique(group)
        sizes = np.array([large[group == g].max() for g in names])
        demand = np.array([amounts[group == g].sum() for g in names], dtype=float)
        queues = [[[int(x), int(left[x])] for x in large[group == g]] for g in names]
        for column, uses in best_combinations(sizes, demand, capacity):
            slots = [int(g) for g in np.flatnonzero(column) for _ in range(column[g])]
            todo = int(uses + 1e-6)
            while todo:
                # A run ends where a slot's group moves on to its next length.
                heads = {g: queues[g][0] for g in set(slots) if queues[g]}
                if len(heads) < len(set(slots)):
                    break
                run = min(todo, *(heads[g][1] // slots.count(g) for g in heads))
                if run:
                    many, take = run, [heads[g] for g in slots]
                else:
                    many, take, ahead = 1, [], {g: [list(x) for x in queues[g][: slots.count(g)]] for g in heads}
                    for g in slots:
                        while ahead[g] and not ahead[g][0][1]:
                            ahead[g].pop(0)
                        if not ahead[g]:
                            break
                        ahead[g][0][1] -= 1
                        take.append(next(x for x in queues[g] if x[0] == ahead[g][0][0]))
                    if len(take) < len(slots):
                        break
                sequences, used = plan.new(many), 0
                for item in take:
                    used = plan.put(item[0], sequences, used)
                    item[1] -= many
                plan.leave(sequences, used)
                for g in heads:
                    queues[g] = [x for x in queues[g] if x[1]]
                todo -= many
        left = {x: n for x, n in left.items() if x <= small * capacity}
        left |= {x: n for queue in queues for x, n in queue}
    for length in sorted(left, reverse=True):
        plan.fill(length, left[length])
    return plan


def pack(cut: DataFrame, capacity: int = 4096) -> DataFrame:
    """``cut(doc_id, piece, length, ...)`` with each piece's ``sequence_id`` and ``offset``.

    Places are gapless from 0 in every sequence.  Pieces of one length are
    interchangeable: they are numbered within salted parts of their length,
    so that a common length doesn't fill one task, and take that number's
    place.
    """
    counts = {r.length: r.n for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = np.array(plan_places(counts, capacity).places, dtype=np.int64).reshape(-1, 4)
    places = places[np.argsort(places[:, 0], kind="stable")]
    length, many, first, offset = places.T
    # Place number k of a length lies in the run that starts at or before it.
    begin = np.cumsum(many) - many
    start_of = dict(zip(*np.unique(length, return_index=True), strict=True))
    start_of = {int(x): int(begin[k]) for x, k in start_of.items()}

    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_SALT))
    parts = cut.withColumn("part", salt)
    before = (
        parts.groupBy("length", "part")
        .agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = (
        parts.withColumn("number", F.row_number().over(within) - 1)
        .join(before.select("length", "part", "before"), ["length", "part"])
        .withColumn("number", F.col("number") + F.col("before"))
    )

    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        at = lengths.map(start_of).to_numpy(np.int64) + numbers.to_numpy(np.int64)
        run = np.searchsorted(begin, at, side="right") - 1
        return pd.DataFrame({"sequence_id": first[run] + at - begin[run], "offset": offset[run]})

    placed = F.pandas_udf(place, "sequence_id long, offset long")(F.col("length"), F.col("number"))
    return numbered.withColumn("place", placed).select(*cut.columns, "place.sequence_id", "place.offset")


def packed_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    with_ids: bool = False,
    cached_words: int = CACHED_WORDS,
) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``capacity`` tokens.

    ``with_ids`` adds each piece's token ids, from which the sequences can be put together.
    Fewer ``cached_words`` save memory in every worker and cost time, nothing else.
    """
    cut = pieces(docs, tokenizer_file, capacity, with_ids=with_ids, cached_words=cached_words)
    return pack(saved(cut, "pieces"), capacity)
