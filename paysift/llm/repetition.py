"""Passages that repeat themselves over and over: maximal periodic runs of words.

A run is a stretch of words with smallest period ``q`` that no neighbouring word
extends, at least ``min_words`` long and at least three periods. Words ``q`` apart
match along a diagonal of the text compared with itself, and a run guarantees a
matching diagonal of ``max(min_words - q, 2q)`` words. So a pair of equal k-grams
``q`` words apart seeds every run, with ``k`` = 16 for periods up to 16, 32 for
those up to 32, and so on. As such a k-gram covers a whole period, its next
occurrence lies exactly one period on: neighbouring occurrences suffice, and a text
of ``n`` words has at most ``n`` seeds for each ``k``.

Every seed is extended both ways. A table holds, for each lag, how far its diagonal
is covered already, so that the other seeds of the same run are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paysift.llm.common import per_batch, texts_of, type_of

MIN_WORDS = 24
MIN_PERIODS = 3
SHORTEST_SEED = 16
RUNS = "array<struct<start:long,length:long,period:long>>"


def seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of k-grams and the lags of their next occurrences, for growing k.

    k-grams get numbers: equal ones the same. Those of twice the length are pairs of
    these numbers, so they are compared exactly and at the cost of a sort.
    """
    names, width = words, 1
    while len(names) > width:
        _, names = np.unique(names[:-width] * (int(names.max()) + 1) + names[width:], return_inverse=True)
        width *= 2
        if width < SHORTEST_SEED:
            continue
        order = np.argsort(names, kind="stable")
        again = np.flatnonzero(names[order[1:]] == names[order[:-1]])
        if not len(again):
            return
        start = order[again]
        lag = order[again + 1] - start
        fits = (lag <= width) & ((lag > width // 2) | (width == SHORTEST_SEED))
        start, lag = start[fits], lag[fits]
        first = np.argsort(start)
        yield start[first], lag[first]


def reach(words: np.ndarray, at: int, lag: int) -> int:
    """The first position from ``at`` on whose word differs from the one ``lag`` words later."""
    end, step = len(words) - lag, 64
    while at < end:
        stop = min(end, at + step)
        differ = np.flatnonzero(words[at:stop] != words[at + lag : stop + lag])
        if len(differ):
            return at + int(differ[0])
        at, step = stop, 2 * step
    return at


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a text, by start and then period."""
    found = []
    if len(words) < MIN_WORDS:
        return found
    covered: dict[int, int] = {}
    for starts, lags in seeds(words):
        for start, lag in zip(starts.tolist(), lags.tolist()):
            if start < covered.get(lag, 0):
                continue
            stop = covered[lag] = reach(words, start, lag)
            while start and words[start - 1] == words[start - 1 + lag]:
                start -= 1
            length = stop + lag - start
            if length >= max(MIN_WORDS, MIN_PERIODS * lag):
                found.append((start, length, lag))
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, and its text with each run cut to its first period.

    Words are what stands between ASCII white space. Returns one row per row of
    ``docs``: ``doc_id``, ``n_words``, ``runs`` (``start`` and ``length`` in words,
    ``period``; by start, then period) and ``collapsed``, the words that are left,
    joined by one space. A null or empty text has no words, no runs and an empty
    ``collapsed``. Repeated rows and null ids are treated like any other row; other
    columns play no part.
    """

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_words, runs, collapsed = [], [], []
        for text in texts_of(batch):
            words = text.split()
            numbers: dict[bytes, int] = {}
            found = runs_of(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
            if found:
                keep = np.ones(len(words), bool)
                for start, length, period in found:
                    keep[start + period : start + length] = False
                collapsed.append(b" ".join([words[i] for i in np.flatnonzero(keep)]))
            else:
                collapsed.append(b" ".join(words))
            n_words.append(len(words))
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"],
        )

    return docs.select("doc_id", "text").mapInArrow(per_batch(measure), f"doc_id {type_of(docs, 'doc_id')}, n_words long, runs {RUNS}, collapsed string")
