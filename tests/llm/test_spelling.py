"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pitchlake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def expected(counts: dict[str, int], min_letters: int, min_count: int, ratio: int) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    found = {}
    for word, n in words.items():
        near = sorted((-m, w) for w, m in words.items() if one_edit(w, word))
        led = near and -near[0][0] >= ratio * n
        found[word] = (near[0][1] if led else None, n, len(near), -near[0][0] if led else None)
    roots = {}
    for word in found:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = root
    return {word: (form, roots[word], *rest) for word, (form, *rest) in found.items()}


@pytest.mark.parametrize("letters", ["ab", "abcé\U0001f600"])
def test_variants_match_a_comparison_of_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    counts = {"".join(rng.choices(letters, k=rng.randint(1, 7))): int(5 ** rng.uniform(0, 6)) for _ in range(500)}
    rows = [*counts.items(), (None, 9), ("aaaaaa", None)]
    table = spark.createDataFrame([(w, n, "x") for w, n in rows], "word string, n long, letter string")
    found = spelling.spelling_variants(table, min_letters=3, min_count=2, ratio=3).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected(counts, 3, 2, 3)
    assert len(found) == len({r.word for r in found})


def test_forms_are_followed_to_the_end(spark):
    words = ["abcdefgh"[:k] for k in range(1, 9)]
    table = spark.createDataFrame([(w, 5 ** (9 - k)) for k, w in enumerate(words)], "word string, n long")
    found = {r.word: (r.form, r.root) for r in spelling.spelling_variants(table, min_letters=1).collect()}
    assert found == {w: (words[k - 1] if k else None, "a") for k, w in enumerate(words)}


def test_words_are_counted_in_odd_texts(spark):
    texts = ["Éa éA EA ea×b", None, "", "12 ?!", "x" * 100_000, "don't", "ea", "ea"]
    table = spark.createDataFrame([(t, 1, "clash") for t in texts], "text string, n int, word string")
    found = {r.word: r.n for r in spelling.count_words(table).collect()}
    # The multiplication sign lies between À and ÿ, so it counts as a letter.
    assert found == Counter(["Éa", "éa", "ea", "ea×b", "x" * 100_000, "don", "t", "ea", "ea"])
    assert spelling.spelling_variants(spelling.count_words(table.limit(0))).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(spelling.count_words(table), ratio=1)
