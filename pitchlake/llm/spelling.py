"""Groups spelling variants: words one edit apart, the rarer one led back to the frequent one.

Neighbours come from permuterm rotations.  A word is marked with an end sign
and rotated so that each letter in turn comes last.  Two words that differ in
that letter share the rest of the rotation; a word that lacks the letter has
the rest as a whole rotation.  So all neighbours of a word lie in ranges of
the sorted rotations, and a scan of each range tells every word in it how many
neighbours it has there and which is the most frequent.  A range holds at most
one word for each letter of the alphabet, and no pairs are written.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.common import saved

LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 200_000
#: Marks the end of a word; words never hold it.
END = "\0"


def lower_ascii(text: str) -> str:
    """``text`` with A to Z in lower case and all else unchanged."""
    return text.lower() if text.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each run of letters occurs in ``texts(text)``, A to Z in lower case.

    A null text has no words.
    """

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find, found = re.compile(f"[{LETTERS}]+").findall, Counter()
        for frame in frames:
            for text in frame["text"]:
                found.update(find(text or ""))
                if len(found) >= COUNTED_WORDS:
                    yield pd.DataFrame(found.items(), columns=["word", "n"])
                    found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "n"])

    spelled = texts.select(F.col("text").cast("string").alias("text")).mapInPandas(counts, "word string, n long")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return spelled.groupBy(F.translate("word", capitals, capitals.lower()).alias("word")).agg(F.sum("n").alias("n"))


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` of each of ``words(word, n)`` that has others one edit away.

    ``near`` is the most frequent of them, the first in code-point order if several are.
    """
    marked = words.select("word", "n", F.concat("word", F.lit(END)).alias("marked"), F.length("word").alias("length"))
    rotation = F.expr("concat(substring(marked, at + 1), substring(marked, 1, at))")
    turned = marked.withColumn("at", F.explode(F.expr("sequence(0, length)")))
    turned = turned.select("word", "n", "length", rotation.alias("turned"))
    # The last letter is the one that may differ; a whole rotation has none.
    skipped = turned.where(~F.endswith("turned", F.lit(END))).select(
        F.expr("substring(turned, 1, length)").alias("range"), F.expr("right(turned, 1)").alias("letter"), "word", "n"
    )
    whole = turned.select(F.col("turned").alias("range"), F.lit("").alias("letter"), "word", "n")
    # In "aab", leaving out either "a" gives "ab": only the first of a run of equal letters counts as left out.
    first = F.expr("right(range, 1) <> letter")
    member = F.struct((-F.col("n")).alias("less"), F.col("word").alias("near"))
    whole_range = Window.unboundedPreceding, Window.unboundedFollowing
    scan = Window.partitionBy("range").orderBy(F.desc("n"), "word").rowsBetween(*whole_range)
    ranges = skipped.union(whole).select(
        "word",
        "letter",
        first.alias("first"),
        F.count(F.when(F.col("letter") != "", 1)).over(scan).alias("others"),
        F.count(F.when(F.col("letter") == "", 1)).over(scan).alias("shorter"),
        F.count(F.when((F.col("letter") != "") & first, 1)).over(scan).alias("longer"),
        F.first(member).over(scan).alias("top"),
        F.nth_value(member, 2).over(scan).alias("second"),
    )
    near = F.when(F.col("letter") == "", F.col("longer")).otherwise(
        F.col("others") - 1 + F.when(F.col("first"), F.col("shorter")).otherwise(0)
    )
    best = F.when(F.col("top.near") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    found = ranges.where("second IS NOT NULL").groupBy("word").agg(F.sum(near).alias("n_near"), F.min(best).alias("best"))
    return found.select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def followed(links: DataFrame) -> DataFrame:
    """``(word, root)`` for ``links(word, form)``: where following forms ends.

    Each pass doubles the steps taken, so the passes grow with the logarithm
    of the longest chain.  Chains must not close.
    """
    state, moved = saved(links.select("word", F.col("form").alias("root")), "forms"), True
    while moved:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = state.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        step = saved(step, "forms")
        moved = bool(step.where("next IS NOT NULL").take(1))
        state = step.drop("next")
    return state


def spelling_variants(words: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of ``words(word, n)`` that are long and frequent enough.

    ``form`` is the word's most frequent neighbour, if that occurs at least
    ``ratio`` times as often, and ``root`` the end of the chain of forms, the
    word itself if it has none.  Counts of repeated words are added up; null
    words and counts are left out.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variant, or chains could close")
    kept = (
        words.where("word IS NOT NULL")
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
        .where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    )
    kept = saved(kept, "words")
    led = F.col("near_n") >= ratio * F.col("n")
    found = kept.join(neighbours(kept), "word", "left").select(
        "word",
        F.when(led, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, F.col("near_n")).alias("form_n"),
    )
    found = saved(found, "variants")
    roots = followed(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
