"""Periodic runs against a plain search over all periods."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from paysift.llm import jobs, repetition


def plain_runs(words):
    """Every maximal stretch of three periods and 24 words, found by trying each period."""
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)  # smaller periods come first
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def made_up_texts():
    rng = random.Random(5)
    for n in range(150):
        word = lambda: rng.choice("abcd"[: rng.randint(1, 4)])
        text = []
        while len(text) < 30 + 2 * n:
            unit = [word() for _ in range(rng.randint(1, 40))]
            text += unit * rng.choice([1, 1, 2, 3, 4, 9]) + unit[: rng.randint(0, len(unit))]
            if rng.random() < 0.5:
                text += [f"w{len(text)}"]
        yield text
    shared = [f"x{i}" for i in range(20)]  # every 16 words of a period stand twice in it
    yield [*shared, "a", *shared, "a", *shared, "b", *shared, "b"] * 4


def test_equals_plain_search():
    some = 0
    for text in made_up_texts():
        numbers = {w: i for i, w in enumerate(dict.fromkeys(text))}
        found = repetition.runs_of(np.array([numbers[w] for w in text]))
        assert sorted(found) == plain_runs(text), text
        some += len(found)
    assert some > 200


def test_report(spark):
    texts = [None, "", " \n", "one two", " ".join(["ab"] * 23), "\t".join(["ab"] * 24), " ".join([*"xyz", *("p", "q") * 20, *("r", "s", "t") * 20, "end"]), " ".join(["no"] * 30_000)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, start long, runs long")
    for row in jobs.repetition_report(docs.union(docs.selectExpr("NULL", "text", "start", "runs"))).collect():
        if row.doc_id is None:
            continue
        words = (texts[row.doc_id] or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (best[1] and 1000 * best[1] // best[2])
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()
    assert jobs.repetition_report(docs.limit(0)).collect() == []
