"""Toxicity by a weighted lexicon.

Texts are folded first: homoglyphs and digits that stand for letters become
those letters, one character for one, so ``1d10t`` reads ``idiot``. An
Aho-Corasick automaton then finds the lexicon's terms at the start of words; a
match inside an exception phrase does not count. The sum of weights, divided by
the length of the text, becomes a probability through a calibrated curve.

The lexicon starts from common insults and is extended, weighted and calibrated
on labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.common import per_batch, settled, type_of

#: Common English insults, the part of the lexicon that needs no labels.
INSULTS = ["asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumbass", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "retard", "scum", "shithead", "stupid", "trash", "worthless"]
#: Phrases in which these words are harmless.
EXCEPTIONS = ["trash can", "trash bin", "trash bag", "trash talk", "clown fish", "clownfish", "idiot proof", "idiot-proof", "jerk chicken", "pathetic fallacy", "loser bracket", "class clown"]
#: Cyrillic and Greek letters and the Latin ones they look like, then digits and signs used as letters.
LOOKS_LIKE = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ѕ": "s", "ԁ": "d", "ο": "o", "α": "a", "ι": "i", "ν": "v", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FOLD = {ord(k): v for k, v in LOOKS_LIKE.items()} | {ord(k.upper()): v for k, v in LOOKS_LIKE.items() if len(k.upper()) == 1 and k.isalpha()}
FOLD |= {c: chr(c + 32) for c in range(65, 91)}
PREFIXES = range(4, 9)


@dataclass
class Lexicon:
    """Terms with weights, and the curve from weight per word to probability."""

    weights: dict[str, float]
    slope: float = 2.0
    intercept: float = 0.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in [*self.weights.items(), *((p, None) for p in EXCEPTIONS)]:
                self._automaton.add_word(term, (len(term), weight))
            self._automaton.make_automaton()
        return self._automaton

    def density(self, text: str) -> float:
        """Weight per hundred words, on a log scale; texts under 50 words count as 50."""
        folded = text.translate(FOLD)
        found, harmless = [], []
        for end, (length, weight) in self.automaton().iter(folded):
            start = end - length + 1
            if weight is None:
                if not text[end + 1 : end + 2].isalpha():
                    harmless.append((start, end))
            elif start == 0 or not text[start - 1].isalpha():
                found.append((start, weight))
        if harmless:
            covered = {x for a, b in harmless for x in range(a, b + 1)}
            found = [x for x in found if x[0] not in covered]
        return math.log1p(100 * sum(w for _, w in found) / max(50, len(text.split()))) if found else 0.0

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * self.density(text)))))


def terms_of(text: str) -> set[str]:
    """The beginnings, 4 to 8 letters long, of the folded words of a text."""
    words = {w.strip("#*%&|<>.,;:!?\"'()") for w in set(text.translate(FOLD).split())}
    return {w[:n] for w in words for n in PREFIXES if len(w) >= n}


def fit_lexicon(docs: DataFrame, labels: DataFrame, fit_rows: int = 8_000, n_terms: int = 300) -> Lexicon:
    """Learn terms, weights and calibration from documents and their labels (``doc_id``, ``toxic``).

    At most ``fit_rows`` labelled documents are used, chosen by a hash of ``doc_id``
    before any text moves, and at most ``n_terms`` terms are learned.
    A term enters when it is at least four times as common in toxic documents
    and a likelihood-ratio test finds that no accident; of terms that begin
    alike the most telling one enters. Without labels of both kinds, the
    insults alone decide.
    """
    known = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.join(docs.filter("text IS NOT NULL").select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    sample = settled(docs.filter("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    totals = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    prior = Lexicon({w: 3.0 for w in INSULTS}, slope=4.0, intercept=-4.0)
    if not n_toxic or not n_clean:
        return prior

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                seen[toxic].update(terms_of(text))
        terms = [*{*seen[0], *seen[1]}]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([seen[k][t] for t in terms], pa.int64()) for k in (1, 0))], ["term", "toxic", "clean"])

    share = F.expr(f"(toxic + clean) / {n_toxic + n_clean}")
    surprise = F.col("toxic") * F.log(F.col("toxic") / (n_toxic * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n_clean * share))).otherwise(0)
    ratio = ((F.col("toxic") + 0.5) / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    telling = (
        sample.mapInArrow(count, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic >= 3")
        .select("term", ratio.alias("ratio"), surprise.alias("surprise"))
        .filter("ratio >= 4 AND surprise >= 8")
        .orderBy(F.desc("surprise"), F.desc(F.length("term")), "term")
        .limit(20 * n_terms)
        .collect()
    )
    weights: dict[str, float] = {}
    for row in telling:
        if len(weights) < n_terms and not any(t.startswith(row.term) or row.term.startswith(t) for t in weights):
            weights[row.term] = math.log(row.ratio)
    for word in INSULTS:
        if not any(word.startswith(t) for t in weights):
            weights[word] = 3.0
    return calibrated(Lexicon(weights), sample)


def calibrated(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """Fit the curve from density to probability by logistic regression on the (bounded) sample."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lexicon.density(t) for t in batch["text"].to_pylist()], pa.float64()), batch["toxic"]], ["x", "y"])

    rows = np.array(sample.mapInArrow(per_batch(measure), "x double, y int").collect(), float)
    x, y = np.c_[np.ones(len(rows)), rows[:, 0]], rows[:, 1]
    beta, ridge = np.zeros(2), np.diag([1e-3, 0.05])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ beta)
    if beta[1] <= 0:
        return Lexicon(lexicon.weights, slope=4.0, intercept=-4.0)
    return Lexicon(lexicon.weights, slope=float(beta[1]), intercept=float(beta[0]))


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from its text alone; null counts as empty."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([lexicon.score(t or "") for t in batch["text"].to_pylist()], pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(per_batch(score), f"doc_id {type_of(docs, 'doc_id')}, score double")
