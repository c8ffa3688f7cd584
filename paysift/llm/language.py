"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams (1 to 3 characters, on UTF-8 bytes) weighted by
TF-IDF. Weights are trained with follow-the-regularised-leader, whose L1 part
keeps them sparse and whose L2 part keeps them small. Scores are then divided by
a temperature fitted on rows that training left out, so that they mean what
they say.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.common import per_batch, settled, texts_of, type_of

BUCKETS = 1 << 15
UNKNOWN = "und"
#: A-Z to lower case; digits, signs and white space to one blank. Bytes of other characters stay.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))


def gram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams and how often each occurs; empty for a text without letters."""
    folded = text.translate(FOLD)
    if folded.isspace() or not folded or not text.isascii() and not any(c.isalpha() for c in text.decode("utf-8", "replace")):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a = np.frombuffer(b" " + folded + b" ", np.uint8).astype(np.uint32)
    grams = [a, a[:-1] * 257 + a[1:] + 65_537, (a[:-2] * 257 + a[1:-1]) * 257 + a[2:] + 16_777_259]
    hashed = np.concatenate([(g * np.uint32(2_654_435_761)) >> np.uint32(17) for g in grams])
    counts = np.bincount(hashed, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def weighted(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Sublinear TF-IDF of unit length."""
    x = (1 + np.log(counts)) * idf[found]
    return x / max(float(np.sqrt(x @ x)), 1e-12)


@dataclass
class LanguageModel:
    """Fitted languages, weights per bucket and language, IDF and temperature."""

    langs: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def predict(self, text: bytes) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        found, counts = gram_counts(text)
        if not len(found) or not self.langs:
            return UNKNOWN, 0.0
        p = softmax(weighted(found, counts, self.idf) @ self.weights[found] / self.temperature)
        return self.langs[int(p.argmax())], float(p.max())


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_langs: int, epochs: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.001) -> np.ndarray:
    """Weights by follow-the-regularised-leader with per-coordinate rates and an elastic-net penalty."""
    z, n = np.zeros((BUCKETS, n_langs)), np.zeros((BUCKETS, n_langs))

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            found, x = rows[i]
            zi, ni = z[found], n[found]
            w = leader(zi, ni)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            z[found] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[found] = ni + g * g
    return leader(z, n)


def fit_languages(labelled: DataFrame, fit_rows: int = 4_000) -> LanguageModel:
    """Fit on ``doc_id``, ``text`` and ``lang``; rows with a null in any of them teach nothing.

    Document frequencies come from all rows. The weights are trained on at most
    ``fit_rows`` documents chosen by a hash of ``doc_id``; every fifth of these
    serves the temperature instead. The number of languages bounds the model.
    """
    labelled = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, docs = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for text in texts_of(batch):
                seen[gram_counts(text)[0]] += 1
                docs += 1
        seen[BUCKETS] = docs
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["bucket", "n"])

    df = np.zeros(BUCKETS + 1)
    for bucket, n in labelled.mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        df[bucket] = n
    idf = np.log((1 + df[BUCKETS]) / (1 + df[:BUCKETS])) + 1

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [gram_counts(t) for t in texts_of(batch)]
        return pa.RecordBatch.from_arrays(
            [batch["lang"], *(pa.array([r[i].astype(np.int32).tobytes() for r in rows], pa.binary()) for i in (0, 1))], ["lang", "found", "counts"]
        )

    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    sample = labelled.join(chosen, "doc_id").orderBy("doc_id").select("lang", "text").mapInArrow(per_batch(features), "lang string, found binary, counts binary").collect()
    langs = sorted({r.lang for r in sample})
    rows = [(f := np.frombuffer(r.found, np.int32), weighted(f, np.frombuffer(r.counts, np.int32), idf)) for r in sample]
    labels = np.array([langs.index(r.lang) for r in sample], np.int64)
    usable = [i for i in range(len(rows)) if len(rows[i][0])]
    train, held = [i for k, i in enumerate(usable) if k % 5], usable[::5]
    if not train:
        return LanguageModel(langs[:1], np.zeros((BUCKETS, len(langs[:1]))), idf)
    weights = ftrl([rows[i] for i in train], labels[train], len(langs))
    logits = np.array([x @ weights[f] for f, x in (rows[i] for i in held)])
    steps = np.geomspace(0.05, 20, 60)
    loss = [-np.log(softmax(logits / t)[np.arange(len(held)), labels[held]] + 1e-12).mean() for t in steps]
    return LanguageModel(langs, weights, idf, float(steps[int(np.argmin(loss))]))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text alone.

    A null text, or one without letters, gets ``und`` and 0.
    """

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, scores = zip(*map(model.predict, texts_of(batch)))
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(per_batch(predict), f"doc_id {type_of(docs, 'doc_id')}, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The documents whose language the model names with a probability of ``least_score`` or more, unchanged."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    text_at = docs.columns.index("text")

    def accept(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.RecordBatch.from_arrays([batch["doc"].field(text_at)], ["text"])
        return batch.filter(pa.array([model.predict(t)[1] >= least_score for t in texts_of(texts)], pa.bool_()))

    return whole.mapInArrow(per_batch(accept), f"doc {type_of(whole, 'doc')}").select("doc.*")
