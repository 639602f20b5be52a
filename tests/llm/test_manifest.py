"""The Merkle manifest against trees built node by node."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pitchlake.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def proofs(level: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    """The top digest over ``level`` and each leaf's siblings, by plain recursion."""
    if len(level) == 1:
        return level[0], [[]]
    runs = [level[k : k + fan_out] for k in range(0, len(level), fan_out)]
    top, above = proofs([digest("".join(run)) for run in runs], fan_out)
    own = [run[:k] + run[k + 1 :] + above[r] for r, run in enumerate(runs) for k in range(len(run))]
    return top, own


def expected(rows: list[tuple], fan_out: int) -> dict:
    trees: dict = {}
    for tree, key, leaf, _ in sorted(rows, key=lambda r: ((r[0] or "").encode(), r[0] is not None, r[1], r[2])):
        trees.setdefault(tree, []).append((key, leaf))
    trees = dict(sorted(trees.items(), key=lambda t: (t[0] is not None, (t[0] or "").encode())))
    inner = {tree: proofs([leaf for _, leaf in leaves], fan_out) for tree, leaves in trees.items()}
    root, above = proofs([top for top, _ in inner.values()], fan_out)
    found = {}
    for (tree, leaves), tops in zip(trees.items(), above, strict=True):
        subroot, siblings = inner[tree]
        for (key, _), own in zip(leaves, siblings, strict=True):
            found[key] = (subroot, root, digest("".join(own + tops)))
    return found


@pytest.mark.parametrize("fan_out", [2, 3, 16])
def test_manifest_matches_trees_built_by_recursion(spark, fan_out):
    rng = random.Random(fan_out)
    trees = [None, "", "b", "ä", "Z", "\U0001f600", "￮", *(f"t{k}" for k in range(20))]
    keys = rng.sample(range(-(10**15), 10**15), 700)
    # One tree holds more than half of the rows; the last ones have a single leaf each.
    rows = [("hot" if k < 400 else trees[k % len(trees)], key, digest(str(key)), None) for k, key in enumerate(keys)]
    rows += [(f"lone{k}", 2 * 10**15 + k, digest(f"lone{k}"), None) for k in range(3)]
    table = spark.createDataFrame(rows, "tree string, id long, leaf string, presented string")
    table = table.withColumn("presented", F.when(F.col("id") % 3 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    result = manifest.merkle_manifest(table.withColumn("position", F.lit("clash")), fan_out).select(
        "*",
        F.sha2(manifest.proof_siblings(F.col("proof")), 256).alias("siblings"),
        manifest.folded_root(F.col("presented"), F.col("proof")).alias("folded"),
    )
    found = {r.id: r for r in result.collect()}
    assert {k: (r.subroot, r.root, r.siblings) for k, r in found.items()} == expected(rows, fan_out)
    assert all((r.folded == r.root) == (r.presented == r.leaf) for r in found.values())


def test_odd_rows_of_a_manifest(spark):
    schema = "tree string, id long, leaf string, presented string"
    assert manifest.merkle_manifest(spark.createDataFrame([], schema)).count() == 0
    lone = manifest.merkle_manifest(spark.createDataFrame([(None, None, "aa", "aa")], schema)).first()
    assert (lone.id, lone.subroot, lone.root, lone.proof) == (None, "aa", "aa", "")
    twice = manifest.merkle_manifest(spark.createDataFrame([("x", 1, "aa", "aa")] * 2, schema)).collect()
    assert [r.root for r in twice] == [digest("aaaa")] * 2
    assert sorted(r.proof for r in twice) == ["*aa/", "aa*/"]


def test_leaf_digest_tells_nulls_lengths_and_columns_apart(spark):
    long_text = "é" * 100_000
    rows = [(1, "a", None), (None, "", "a"), (-7, "é", long_text)]
    table = spark.createDataFrame(rows, "n long, a string, b string")
    found = [r[0] for r in table.select(manifest.leaf_digest(F.col("n"), F.col("a"), F.col("b"))).collect()]
    assert found == [digest("1:11:a-"), digest("-0:1:a"), digest(f"2:-72:é200000:{long_text}")]
