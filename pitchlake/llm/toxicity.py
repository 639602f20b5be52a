"""Toxicity scores from a weighted finite-state grammar of clauses.

A clause is read as a string of symbols: insult, threatening verb,
intention, target, negation, reported speech.  One small machine watches for
each pattern; they are composed into a single machine whose final state says
what a clause does (an insult aimed at someone, a denied one, a quoted one).
Labelled texts give the insult lexicon and the weight of each kind of clause.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import saved
from pitchlake.llm.logistic import fit_logistic, probability

#: Words, together with the end of an English "n't", and the ends of clauses.
TOKEN = re.compile(r"[^\W\d_]+(?:'t(?![^\W\d_]))?|[.!?;\n]")
CLAUSE_END = frozenset(".!?;\n")

# Word lists in English, German, French and Spanish.
TARGETS = "you your u he she they them du dich ihr euch sie tu toi vous ils elle tú usted ustedes ellos".split()
NEGATIONS = "not never nicht kein keine nie pas jamais aucun no nunca jamás tampoco".split()
NEGATIONS += "isn't aren't wasn't weren't don't doesn't didn't won't can't couldn't wouldn't shouldn't".split()
REPORTS = "said says called wrote quoted sagte nannte schrieb dit disait écrit dijo llamó escribió".split()
INTENTIONS = "will gonna shall werde wirst werden vais allons voy vamos".split()
THREATS = "kill hurt destroy shoot stab beat töten schlagen umbringen tuer frapper matar golpear".split()

#: (state, symbol) -> next state; anything else leaves the state as it is.
MACHINES = {
    "insult": {(0, "insult"): 1, (1, "insult"): 2},
    "threat": {(0, "intention"): 1, (1, "threat"): 2},
    "target": {(0, "target"): 1},
    "negation": {(0, "negation"): 1, (1, "insult"): 2, (1, "threat"): 2},
    "reported": {(0, "report"): 1, (1, "insult"): 2, (1, "threat"): 2},
}
SYMBOLS = ("insult", "threat", "intention", "target", "negation", "report")
FEATURES = ("insult", "repeated", "targeted", "negated", "reported", "threat", "targeted threat", "share")


def compose(machines: dict[str, dict[tuple[int, str], int]]) -> tuple[list[tuple[int, ...]], list[dict[str, int]]]:
    """The product machine: its states as tuples of the parts' states, and each state's moves."""
    states: list[tuple[int, ...]] = [(0,) * len(machines)]
    moves: list[dict[str, int]] = []
    for state in states:
        row = {}
        for symbol in SYMBOLS:
            after = tuple(m.get((s, symbol), s) for m, s in zip(machines.values(), state, strict=True))
            if after not in states:
                states.append(after)
            row[symbol] = states.index(after)
        moves.append(row)
    return states, moves


def clause_kind(state: tuple[int, ...]) -> list[int]:
    """What a clause that ends in ``state`` counts as, in the order of ``FEATURES`` but the last."""
    insult, threat, target, negation, reported = state
    plain = insult > 0 and negation < 2 and reported < 2
    return [
        int(plain),
        int(plain and insult == 2),
        int(plain and target),
        int(negation == 2),
        int(reported == 2),
        int(threat == 2),
        int(threat == 2 and target),
    ]


STATES, MOVES = compose(MACHINES)
KINDS = np.array([clause_kind(s) for s in STATES], dtype=float)


def symbols(insults: list[str]) -> dict[str, str]:
    """The symbol of each word that has one."""
    lists = (TARGETS, "target"), (NEGATIONS, "negation"), (REPORTS, "report"), (INTENTIONS, "intention")
    return {w: s for words, s in (*lists, (THREATS, "threat"), (insults, "insult")) for w in words}


def clause_features(text: str | None, symbol_of: dict[str, str]) -> np.ndarray:
    """How often each kind of clause occurs in a text, damped, and the share of its words that insult.

    Insults in clauses that deny or quote them don't count towards the share.
    """
    counts, insults, hits, words, state = np.zeros(KINDS.shape[1]), 0, 0, 0, 0
    for token in itertools.chain(TOKEN.findall((text or "").lower().replace("’", "'")), "."):
        if token in CLAUSE_END:
            if state:
                counts += KINDS[state]
                insults += hits * int(KINDS[state][0])
                hits = state = 0
            continue
        words += 1
        symbol = symbol_of.get(token)
        if symbol:
            hits += symbol == "insult"
            state = MOVES[state][symbol]
    return np.append(np.log1p(counts), np.sqrt(insults / max(words, 1)))


@dataclass(frozen=True)
class ToxicityModel:
    """Insult words and the weights of the clause kinds."""

    insults: list[str]
    weights: np.ndarray

    def score(self, texts: pd.Series) -> np.ndarray:
        symbol_of = symbols(self.insults)
        rows = [clause_features(t, symbol_of) for t in texts]
        return probability(np.array(rows).reshape(len(rows), len(FEATURES)), self.weights)


def insult_lexicon(sample: DataFrame, min_contexts: int, min_odds: float) -> list[str]:
    """Words far commoner in toxic than in other texts of ``sample(text, toxic)``.

    Occurrences are counted once for each following word, so that a passage
    copied into many toxic texts doesn't make insults of its words.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)
    pairs = sample.select("toxic", words.alias("w")).select(
        "toxic", F.explode(F.arrays_zip(F.col("w").alias("word"), F.expr("slice(w, 2, size(w))").alias("next")))
    )
    pairs = pairs.select("toxic", "col.word", "col.next")
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    odds = (F.col("t") + 0.5) / (F.col("c") + 0.5) * F.lit(1.0)
    counts = pairs.groupBy("word").agg(toxic.alias("t"), clean.alias("c"))
    total = counts.agg(F.sum("t"), F.sum("c")).first()
    ratio = ((total[1] or 0) + 1) / ((total[0] or 0) + 1)
    likely = counts.where((F.col("t") >= min_contexts) & (odds * ratio >= min_odds)).select("word")
    found = (
        pairs.where("toxic = 1")
        .join(likely, "word", "left_semi")
        .groupBy("word")
        .agg(F.countDistinct("next").alias("contexts"))
        .where(F.col("contexts") >= min_contexts)
    )
    return sorted(r.word for r in found.collect())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column | None = None,
    sample_rows: int = 20_000,
    min_contexts: int = 5,
    min_odds: float = 20.0,
) -> ToxicityModel:
    """Fit the lexicon and the clause weights on labelled documents.

    ``learn`` says which label rows may be used.  At most ``sample_rows`` of
    them, in the order of a hash of their ids, are used: three quarters for
    the lexicon, the rest for the weights.  Labels other than 0 and 1 are left out.
    """
    rows = labels.where(F.col("toxic").isin(0, 1)).where(F.lit(True) if learn is None else learn)
    chosen = (
        rows.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    sample = saved(texts.join(F.broadcast(chosen), "id"), "labelled-sample")
    part = F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(4))
    insults = insult_lexicon(sample.where(part > 0), min_contexts, min_odds)
    symbol_of = symbols(insults)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = [clause_features(t, symbol_of).tolist() for t in frame["text"]]
            yield pd.DataFrame({"toxic": frame["toxic"], "values": values})

    measured = sample.where(part == 0).mapInPandas(measure, "toxic int, values array<double>").toPandas()
    x = np.array(measured["values"].tolist()).reshape(len(measured), len(FEATURES))
    return ToxicityModel(insults, fit_logistic(x, measured["toxic"].to_numpy(float), ridge=0.2))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity``, the probability that a text is toxic.

    Null and empty texts get the score of a text without any matched clause.
    An existing column of that name is replaced.
    """
    score = F.pandas_udf(lambda texts: pd.Series(model.score(texts)), "double")
    return docs.withColumn("toxicity", score(F.col("text").cast("string")))
