"""The language model against plain counting, and on texts it has not learned from."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from paysift.llm import jobs, language_model
from paysift.llm.elias_fano import EliasFano

SCHEMA = "doc_id long, text string, teaches boolean, words long, block long"


def plain_scores(rows):
    """(tokens, known, base score, score) per row, with exact counts."""
    read = [[*(text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split(), None] for _, text, *_ in rows]
    words, pairs = Counter(), Counter()
    for row, tokens in zip(rows, read):
        if row[2]:
            words.update(tokens)
            pairs.update(zip([None, *tokens], tokens))
    n, prior = words.total(), language_model.PRIOR
    alone = {w: math.log10((words[w] + 1) / (n + len(words) + 1)) for tokens in read for w in tokens}
    for tokens in read:
        score = sum(math.log10((pairs[v, w] + prior * 10 ** alone[w]) / (words[v] + prior)) for v, w in zip([None, *tokens], tokens))
        yield len(tokens), sum(words[w] > 0 for w in tokens), sum(alone[w] for w in tokens), score, n


@pytest.mark.parametrize("block_words", [1, 50, 10**6])
def test_equals_plain_counts(spark, monkeypatch, block_words):
    monkeypatch.setattr(language_model, "BLOCK_WORDS", block_words)
    rng = random.Random(3)
    vocabulary = [f"W{i}é" for i in range(60)] + ["the"] * 40
    texts = [None, "", " \n", "never seen before", *(" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))) for _ in range(80))]
    rows = [(i, t, (None if i == 5 else i % 4 != 3), 1, 2) for i, t in enumerate(texts)]
    rows += [rows[8], rows[8]]
    found = sorted(language_model.text_probabilities(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect())
    wanted = sorted(zip([r[0] for r in rows], plain_scores(rows)))
    assert [r.doc_id for r in found] == [i for i, _ in wanted]
    for row, (_, (tokens, known, base, score, n)) in zip(found, wanted):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (tokens, known, n)
        assert row.base_score == pytest.approx(base, abs=1e-6)
        assert row.score == pytest.approx(score, abs=tokens / language_model.STEPS)


def test_nothing_to_learn_from(spark):
    assert language_model.text_probabilities(spark.createDataFrame([], SCHEMA)).collect() == []
    (row,) = language_model.text_probabilities(spark.createDataFrame([(None, "a b", False, 1, 1)], SCHEMA)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)


def test_held_out_texts_become_likelier(spark, data_dir):
    """Pairs must tell more about unseen documents than words alone."""
    held_out = jobs.text_scores(spark, f"{data_dir}/sf0.01").filter("held_out")
    base, score, tokens = held_out.selectExpr("sum(base_score)", "sum(score)", "sum(n_tokens)").first()
    assert score / tokens > base / tokens + 0.1


def test_elias_fano():
    rng = np.random.default_rng(1)
    for n, universe in [(0, 1), (1, 5), (1, 2**62), (10, 12), (1000, 10**5), (5000, 2**60)]:
        values = np.unique(rng.integers(0, universe, n))
        packed = EliasFano.of(values)
        assert (packed.get(np.arange(len(values))) == values).all()
        asked = np.concatenate([values, rng.integers(0, universe, 500), [0, universe - 1, 2**62]])
        place = {v: i for i, v in enumerate(values.tolist())}
        assert packed.find(asked).tolist() == [place.get(v, -1) for v in asked.tolist()]
    repeated = np.sort(rng.integers(0, 50, 400))
    assert (EliasFano.of(repeated).get(np.arange(400)) == repeated).all()
