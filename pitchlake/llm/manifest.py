"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Each tree's leaves are ordered by their ids; every ``fan_out`` consecutive
nodes have one parent, until one node is left, the tree's subroot.  The
subroots, ordered by tree, are joined into the root in the same way.

Digests move by time-forward processing.  Nodes are labelled by level and
place; a priority queue ordered by label hands each digest to its parent,
which is computed once all of its children have arrived.  A sweep through
the labels in reverse then hands each node what its proof shares with its
siblings'.  A task holds blocks of ``fan_out ** BLOCK_LEVELS`` leaves; between
blocks the sorted shuffle does the queue's work, so a tree of any size is
spread over all tasks.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.common import saved

BLOCK_LEVELS = 3
FRAME_ROWS = 1000
Label = tuple[int, int]


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values; each is its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def proof_siblings(proof: Column) -> Column:
    """All sibling digests of a proof, from the leaf's level up, left to right."""
    return F.replace(F.replace(proof, F.lit("*"), F.lit("")), F.lit("/"), F.lit(""))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``; any other root than the stored one shows a change."""
    steps = F.filter(F.split(proof, "/"), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda own, step: F.sha2(F.replace(step, F.lit("*"), own), 256))


def height(size: int, fan_out: int) -> int:
    """Levels above ``size`` nodes that a block covers."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // fan_out), levels + 1
    return levels


def ascend(digests: list[str], levels: int, fan_out: int) -> tuple[str, dict[Label, list[str]]]:
    """The digest of a block, and each inner node's children by the node's label."""
    queue = [((1, k // fan_out), k, digest) for k, digest in enumerate(digests)]
    children: dict[Label, list[str]] = {}
    digest = digests[0]
    while levels and queue:
        level, place = label = queue[0][0]
        arrived = []
        while queue and queue[0][0] == label:
            arrived.append(heapq.heappop(queue)[2])
        children[label] = arrived
        digest = hashlib.sha256("".join(arrived).encode()).hexdigest()
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // fan_out), place, digest))
    return digest, children


def descend(children: dict[Label, list[str]], levels: int, above: str, fan_out: int) -> dict[Label, str]:
    """Every leaf's proof by its label, given what the block's own node has ``above`` it."""
    proofs = {(levels, 0): above}
    for label in reversed(children):
        level, place = label
        shared, family = proofs.pop(label), children[label]
        for k in range(len(family)):
            step = f"{''.join(family[:k])}*{''.join(family[k + 1 :])}/"
            proofs[level - 1, place * fan_out + k] = step + shared
    return proofs


def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[str, int], Iterator[tuple]]]:
    """The rows of each (tree, block), which lead the columns that the frames are sorted by."""
    rows = itertools.chain.from_iterable(frame.itertuples(index=False, name=None) for frame in frames)
    return itertools.groupby(rows, key=itemgetter(0, 1))


def framed(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    for part in itertools.batched(rows, FRAME_ROWS):
        yield pd.DataFrame(part, columns=columns)


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves(tree, id, digest, ...)`` with their tree's ``size`` and their ``position`` in it.

    Rows are sorted over all tasks; a row's position is its place in its
    task plus what earlier tasks hold of its tree.
    """
    order = ["tree", "id", "digest"]
    ranged = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = saved(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered")
    stored = stored.withColumn("task", F.shiftright("at", 33))
    earlier = Window.partitionBy("tree").orderBy("task")
    runs = (
        stored.groupBy("tree", "task")
        .agg(F.count("*").alias("n"), F.min("at").alias("first"))
        .select(
            "tree",
            "task",
            (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
            F.sum("n").over(Window.partitionBy("tree")).alias("size"),
        )
    )
    placed = stored.join(runs, ["tree", "task"]).withColumn("position", F.col("at") + F.col("shift"))
    return saved(placed.drop("at", "task", "shift"), "leaves")


def climbed(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """Tables of nodes, each ``BLOCK_LEVELS`` levels above the one before, up to one node for each tree."""
    span = fan_out**BLOCK_LEVELS
    columns = ["tree", "position", "size", "digest"]

    def parents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for (tree, block), members in blocks(frames):
                _, _, _, sizes, digests = zip(*members, strict=True)
                digest, _ = ascend(list(digests), height(sizes[0], fan_out), fan_out)
                yield tree, block, -(-sizes[0] // span), digest

        return framed(rows(), columns)

    tables = [leaves]
    while (tables[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = tables[-1].select("tree", F.expr(f"position div {span}").alias("block"), "position", "size", "digest")
        ordered = nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")
        schema = "tree string, position long, size long, digest string"
        tables.append(saved(ordered.mapInPandas(parents, schema), "nodes"))
    return tables


def proven(tables: list[DataFrame], above: DataFrame, fan_out: int) -> DataFrame:
    """The leaves of ``tables`` with their proofs, given ``above(tree, position, subroot, proof)`` of each tree's top."""
    span = fan_out**BLOCK_LEVELS
    carried = ["id", "digest", "presented"]
    columns = ["tree", "position", *carried, "subroot", "proof"]

    def children(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for (tree, block), members in blocks(frames):
                *_, subroot, shared = next(members)
                nodes = list(members)
                levels = height(nodes[0][3], fan_out)
                _, families = ascend([node[5] for node in nodes], levels, fan_out)
                proofs = descend(families, levels, shared, fan_out)
                for k, (_, _, position, _, *values, _, _) in enumerate(nodes):
                    yield tree, position, *values, subroot, proofs[0, k]

        return framed(rows(), columns)

    schema = ", ".join(f"{c} {'long' if c == 'position' else 'string'}" for c in columns)
    nothing = F.lit(None).cast("string")
    for nodes in reversed(tables[:-1] or tables):
        known = [F.col(c).cast("string").alias(c) if c in nodes.columns else nothing.alias(c) for c in carried]
        block = F.expr(f"position div {span}").alias("block")
        below = nodes.select("tree", block, "position", "size", *known, nothing.alias("subroot"), nothing.alias("proof"))
        tops = above.select(
            "tree",
            F.col("position").alias("block"),
            F.lit(-1).cast("long").alias("position"),
            F.lit(0).cast("long").alias("size"),
            *(nothing.alias(c) for c in carried),
            "subroot",
            "proof",
        )
        messages = tops.unionByName(below).repartition("tree", "block")
        above = messages.sortWithinPartitions("tree", "block", "position").mapInPandas(children, schema)
    return above


def merkle_manifest(leaves: DataFrame, fan_out: int = 16) -> DataFrame:
    """``(id, leaf, presented, subroot, root, proof)`` for every row of ``leaves(tree, id, leaf, presented)``.

    ``leaf`` is the row's digest when the manifest is made, and ``presented``
    what someone else holds of the row; it is passed on to be checked with
    ``folded_root``.  A proof has one step for each level from the leaf to
    the root: the siblings' digests, left to right, with ``*`` in the node's
    own place and ``/`` at the end.

    Trees are ordered by name as bytes, and leaves by id; nulls come first in
    both.  Rows that share an id are ordered by digest, and repeated rows are
    leaves each.  An empty table gives no rows.
    """
    id_type = leaves.schema["id"].dataType
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit("")).alias("tree"),
        "id",
        F.col("leaf").alias("digest"),
        "presented",
    )
    forest = climbed(numbered(saved(rows, "digests")), fan_out)
    subroots = forest[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")
    crown = climbed(numbered(subroots), fan_out)
    root = crown[-1].first()
    start = crown[-1].select("tree", "position", F.lit("").alias("subroot"), F.lit("").alias("proof"))
    tops = saved(proven(crown, start, fan_out), "subroots").select(
        F.col("id").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "proof"
    )
    return proven(forest, tops, fan_out).select(
        F.col("id").cast(id_type).alias("id"),
        F.col("digest").alias("leaf"),
        "presented",
        "subroot",
        F.lit(root and root["digest"]).cast("string").alias("root"),
        "proof",
    )
