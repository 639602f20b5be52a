"""Finds personal data and credentials in texts.

Emails, IP addresses, card and phone numbers follow fixed patterns.  Other
strings that mix letters and digits may be credentials: labelers (patterns, a
gazetteer of key names, the shape of the string, its look as a word) vote on
each, expectation-maximisation estimates from all votes how reliable each
labeler is, and the resulting probabilities train the classifier that decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.logistic import fit_logistic, probability

KINDS = ("email", "ip", "card", "phone", "secret")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that failed once fails from its later digits too, so matches start where digits start.
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LETTERS_DIGITS = re.compile(r"[A-Za-z0-9]+")
KEY_NAMES = re.compile(r"(?i)(?:password|passwort|passwd|pwd|secret|token|api.?key|contraseña|clave|mot de passe)\W*$")
KNOWN_SECRET = re.compile(r"(?:AKIA[0-9A-Z]{16}|[0-9a-f]{16,64}|gh[pousr]_[A-Za-z0-9]{36})")
WORDLIKE = re.compile(r"[A-Za-z][a-z]{5,}")
LABELERS = 4

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, looked for around each @ instead of from every letter."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then position; kinds may overlap."""
    found = list(emails(text))
    for m in IP.finditer(text):
        parts = m[0].split(".")
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def keyed(text: str, start: int) -> bool:
    """Whether the name of a key, like "password:", stands right before ``start``."""
    return bool(KEY_NAMES.search(text[max(0, start - 24) : start]))


def candidates(text: str, taken: list[Span], min_length: int = 12) -> Iterator[tuple[int, int]]:
    """Strings of letters and digits, both present, that no fixed pattern covers.

    After the name of a key they may be of any length, elsewhere not below ``min_length``.
    """
    end = 0
    digit = re.compile("[0-9]")
    while m := digit.search(text, end):
        start = m.start()
        while start > end and text[start - 1].isascii() and text[start - 1].isalnum():
            start -= 1
        end = LETTERS_DIGITS.match(text, start).end()
        word = text[start:end]
        if not word.isdigit() and (len(word) >= min_length or keyed(text, start)):
            if not any(a < end and start < b for _, a, b in taken):
                yield start, end


def votes(text: str, start: int, end: int) -> list[int]:
    """Each labeler's vote on a candidate: 1 for a secret, -1 against it, 0 for none."""
    word = text[start:end]
    digits = sum(map(str.isdigit, word)) / len(word)
    return [
        1 if KNOWN_SECRET.fullmatch(word) else -1,
        1 if keyed(text, start) else 0,
        1 if len(set(word)) >= 8 and digits >= 0.1 else -1,
        -1 if WORDLIKE.search(word) else 0,
    ]


def features(text: str, start: int, end: int) -> list[float]:
    """What the classifier sees of a candidate."""
    word = text[start:end]
    n = len(word)
    return [
        min(n, 64) / 64,
        sum(map(str.isdigit, word)) / n,
        sum(map(str.isupper, word)) / n,
        min(len(set(word)), 20) / 20,
        float(keyed(text, start)),
        float(bool(WORDLIKE.search(word))),
    ]


def label_probabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """P(secret) of each vote pattern, by expectation-maximisation.

    A labeler votes 1, 0 or -1 with probabilities that depend on the true
    class alone; the class shares and these probabilities are estimated from
    how often each pattern of votes occurs.  A prior worth half of the votes
    says that labelers know better than chance; without it, candidates that
    are nearly all secrets would be split into two kinds of them.
    """
    prior = {-1: 0.05, 0: 0.15, 1: 0.8}, {-1: 0.4, 0: 0.55, 1: 0.05}
    trust = counts.sum() / 2
    belief = np.clip(0.5 + patterns.sum(axis=1) / (2 * patterns.shape[1] + 1), 0.05, 0.95)
    for _ in range(rounds):
        score = []
        for weight, expected in zip((belief * counts, (1 - belief) * counts), prior, strict=True):
            logs = np.full(len(patterns), np.log(weight.sum() + 1))
            for votes_of in patterns.T:
                share = {
                    v: (weight[votes_of == v].sum() + trust * p) / (weight.sum() + trust) for v, p in expected.items()
                }
                logs += np.log([share[v] for v in votes_of])
            score.append(logs)
        belief = 1 / (1 + np.exp(np.clip(score[1] - score[0], -50, 50)))
    return belief


@dataclass(frozen=True)
class PiiModel:
    """The span classifier; without weights only the fixed patterns are found."""

    weights: np.ndarray | None = None

    def spans(self, text: str | None) -> list[Span]:
        """All spans by kind, in the order of ``KINDS``, then position."""
        text = text or ""
        found = pattern_spans(text)
        if self.weights is not None:
            places = list(candidates(text, found))
            if places:
                p = probability(np.array([features(text, *x) for x in places]), self.weights)
                found += [("secret", *x) for x, keep in zip(places, p >= 0.5, strict=True) if keep]
        return found

    def redact(self, text: str | None) -> str | None:
        """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
        if text is None:
            return None
        out, at = [], 0
        for kind, start, end in sorted(self.spans(text), key=lambda s: (s[1], -s[2])):
            if start >= at:
                out += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join(out) + text[at:]


def train_pii(docs: DataFrame, sample_rows: int = 20_000) -> PiiModel:
    """Learn the credential classifier from unlabelled ``docs``.

    The labelers' reliabilities come from the votes in all documents.  The
    classifier is fitted on at most ``sample_rows`` candidates, in the order
    of a hash of their document and position.
    """

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, text in zip(frame["id"], frame["text"], strict=True):
                if text:
                    for a, b in candidates(text, pattern_spans(text)):
                        rows.append((doc, a, votes(text, a, b), features(text, a, b)))
            yield pd.DataFrame(rows, columns=["id", "start", "votes", "features"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    voted = texts.mapInPandas(vote, "id long, start long, votes array<int>, features array<double>")
    # One pass over the texts: counts of all votes, and each pattern's share of the sample.
    per_pattern = max(1, sample_rows // 3**LABELERS)
    order = F.struct(F.xxhash64("id", "start").alias("order"), "id", "start", "features")
    grouped = voted.withColumn("part", F.pmod(F.xxhash64("id", "start"), F.lit(per_pattern)))
    parts = grouped.groupBy("votes", "part").agg(F.count("*").alias("n"), F.min(order).alias("first"))
    rows = parts.select("votes", "n", F.col("first.features").alias("features")).collect()
    if not rows:
        return PiiModel()
    counts: dict[tuple[int, ...], int] = {}
    for r in rows:
        counts[tuple(r.votes)] = counts.get(tuple(r.votes), 0) + r.n
    belief = dict(zip(counts, label_probabilities(np.array(list(counts)), np.array(list(counts.values()))), strict=True))
    x, y = np.array([r.features for r in rows]), np.array([belief[tuple(r.votes)] for r in rows])
    return PiiModel(fit_logistic(x, y, ridge=0.1))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """``docs``' ids with ``spans``, an array of (kind, start, end) in code points, the end exclusive.

    Null and empty texts have no spans.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in model.spans(t)] for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["id"], "spans": found})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return texts.mapInPandas(batches, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind; other columns stay."""
    clean = F.pandas_udf(lambda texts: pd.Series([model.redact(t) for t in texts], dtype=object), "string")
    return docs.withColumn("text", clean(F.col("text").cast("string")))
