"""Probability of every text under a model of word pairs learned from the corpus itself.

The model is a trie read from the last word backwards: words, and below each word
those that came before it. A pair's smoothed probability adds ``PRIOR`` imagined
occurrences, shared out by how common the word is on its own:
``p(word | before) = (n(before, word) + PRIOR * p(word)) / (n(before) + PRIOR)``.
Only the numerator belongs to a pair, and it depends on the word and its pairs alone.
So the trie is split by word over many tasks, which need nothing from each other, and
grows with the corpus without ever being in one place.

1. Documents are read once, in blocks of some million words kept as small numbers.
2. Each block sends each part of the trie the different pairs it holds, with their
   counts in documents that teach. A pair is sent once a block, however common it is.
   The pairs of the few most common words are spread over all parts.
3. Each part adds up the counts and builds its levels: rising sequences of words,
   pointers and preceding words in Elias-Fano form, and probabilities in 16 bits. They
   are mapped from files and searched for the pairs of every block.
4. Each block adds up the answers for its documents.

Words and pairs are compared by hashes, of 64 bits and of 32 bits within a word.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.common import settled, texts_of, type_of
from paysift.llm.elias_fano import EliasFano

#: Imagined occurrences of every context.
PRIOR = 50.0
#: Words after which a block is complete, and words a part of the trie is made for.
BLOCK_WORDS, PART_WORDS = 2_000_000, 16_000_000
#: A word with a larger share of all words than this is spread over all parts.
COMMON_SHARE = 0.001
#: Probabilities are stored as logarithms in steps of 1/2,500; 65,535 steps reach down to 10**-26.
STEPS = 2500
#: Ends every text and stands before its first word; no word contains white space.
END = b"\n"


def word_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: per document its id, whether it teaches and its length; then the block's words and the texts in numbers."""
    id_type = type_of(docs, "doc_id")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, teaches, texts, numbers, size = [], [], [], {}, 0

        def block(kind: pa.DataType) -> pa.RecordBatch:
            lengths = [len(t) for t in texts]
            text = np.concatenate(texts)
            taught = np.bincount(text[np.repeat(np.array(teaches, bool), lengths)], minlength=len(numbers))
            words = np.array([xxhash.xxh3_64_intdigest(w) >> 1 for w in numbers], np.int64)
            whole = {"ids": pa.array([ids], pa.list_(kind)), "teaches": [teaches], "lengths": [lengths], "words": [words], "taught": [taught]}
            return pa.RecordBatch.from_pydict(whole | {"text": [pa.compress(text.astype(np.uint32), "zstd", asbytes=True)]})

        for batch in batches:
            for doc_id, learn, text in zip(batch["doc_id"].to_pylist(), batch["teaches"].to_pylist(), texts_of(batch)):
                words = [*text.lower().split(), END]
                ids.append(doc_id)
                teaches.append(bool(learn))
                texts.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
                size += len(words)
                if size >= BLOCK_WORDS:
                    yield block(batch["doc_id"].type)
                    ids, teaches, texts, numbers, size = [], [], [], {}, 0
        if size:
            yield block(batch["doc_id"].type)

    schema = f"ids array<{id_type}>, teaches array<boolean>, lengths array<long>, words array<long>, taught array<long>, text binary"
    return docs.mapInArrow(read, schema).withColumn("block", F.monotonically_increasing_id())


class Pairs:
    """The different word pairs of a block, in a fixed order, and the part of the trie that each belongs to."""

    def __init__(self, block: pa.RecordBatch | pa.Table, row: int, n_parts: int, common: dict[int, int]):
        self.lengths, words, teaches = (np.array(block[c][row].as_py()) for c in ("lengths", "words", "teaches"))
        text = np.frombuffer(pa.decompress(block["text"][row].as_py(), 4 * int(self.lengths.sum()), "zstd"), np.uint32)
        # Numbered in the order of their hashes, words and pairs are asked for in the order in which the trie holds them.
        order = np.argsort(words)
        self.words, place = words[order], np.empty_like(order)
        place[order] = np.arange(len(order))
        self.text = place[text]
        before = np.concatenate([self.text[-1:], self.text[:-1]])  # what stands before a text is the end of another
        keys, self.place = np.unique(self.text * len(self.words) + before, return_inverse=True)
        self.word, before = np.divmod(keys, len(self.words))
        self.taught = np.bincount(self.place[np.repeat(teaches, self.lengths)], minlength=len(keys))
        self.before = self.words[before] >> 31
        spread = np.isin(self.words, [*common])[self.word]
        parts = np.where(spread, self.before, self.words[self.word] & 0xFFFFFFFF) % n_parts
        order = np.argsort(parts, kind="stable")
        found, starts = np.unique(parts[order], return_index=True)
        self.parts = dict(zip(found.tolist(), np.split(order, starts[1:])))


class Trie:
    """One part of the trie, mapped from the files of a folder."""

    def __init__(self, folder: str):
        self.data = {name[:-4]: np.asarray(np.load(f"{folder}/{name}", mmap_mode="r")) for name in os.listdir(folder)}
        self.words, self.pointers, self.before = (
            EliasFano(self.data[f"{k}_low"], self.data[f"{k}_high"], *self.data[f"{k}_shape"].tolist()) for k in ("words", "pointers", "before")
        )

    @staticmethod
    def write(folder: str, words: np.ndarray, before: np.ndarray, taught: np.ndarray, common: dict[int, int], n: int, n_words: int) -> None:
        """Build the levels from pairs with their counts; a pair may come several times."""
        words, before, taught = words[taught > 0], before[taught > 0], taught[taught > 0]
        names = np.unique(np.concatenate([words, np.array([*common], np.int64)]))  # every part knows the common words
        rank = np.searchsorted(names, words)
        keys, place = np.unique((rank << 32) | before, return_inverse=True)
        counts = np.bincount(place, taught, len(keys))
        totals = np.bincount(keys >> 32, counts, len(names)).astype(np.int64)
        totals = np.array([common.get(w, t) for w, t in zip(names.tolist(), totals.tolist())], np.int64)
        alone = PRIOR * (totals + 1) / (n + n_words + 1)
        levels = {"words": names, "pointers": np.searchsorted(keys >> 32, np.arange(len(names) + 1)), "before": keys}
        data = {"totals": totals, "unseen": logs(np.append(alone, PRIOR / (n + n_words + 1)), n), "seen": logs(counts + alone[keys >> 32], n)}
        for name, values in levels.items():
            level = EliasFano.of(values)
            data |= {f"{name}_low": level.low, f"{name}_high": level.high, f"{name}_shape": np.array([level.width, level.n])}
        for name, values in data.items():
            np.save(f"{folder}/{name}.npy", values)

    def search(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each word, and the smoothed probability of the pair as a logarithm; equal words stand together."""
        first = np.flatnonzero(np.diff(words, prepend=-1))
        repeats = np.diff(first, append=len(words))
        rank = self.words.find(words[first])
        known = rank >= 0
        totals = np.where(known, self.data["totals"][rank] if len(self.data["totals"]) else 0, 0)
        weights = np.repeat(self.data["unseen"][rank], repeats)  # the last entry, at -1, is for unknown words
        asked = np.flatnonzero(np.repeat(known, repeats))
        rank, repeated = rank[known], repeats[known]
        start, stop, base = (np.repeat(x, repeated) for x in (self.pointers.get(rank), self.pointers.get(rank + 1), rank << 32))
        found = self.before.find(base | before[asked], start, stop)
        weights[asked[found >= 0]] = self.data["seen"][found[found >= 0]]
        return np.repeat(totals, repeats), weights


def logs(weights: np.ndarray, n: int) -> np.ndarray:
    """Weights out of ``n`` and the imagined occurrences, as negative logarithms in 16 bits."""
    return np.minimum(65_535, np.rint(-STEPS * np.log10(weights / (n + PRIOR)))).astype(np.uint16)


def text_probabilities(docs: DataFrame) -> DataFrame:
    """How probable every text is, learned from the documents whose ``teaches`` is true.

    Words are what stands between ASCII white space, A-Z lower-cased; the end of a text
    counts as a word. Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in learning), ``train_tokens`` (all tokens learned from),
    ``base_score`` (by words alone, one added to each count) and ``score`` (by pairs),
    both as the logarithm to base 10 of the text's probability. A null text counts as
    empty, which leaves its end. A null ``teaches`` is false; without any document to
    learn from all scores are 0. Repeated rows are learned from and scored each; null ids
    and other columns play no part.
    """
    spark = docs.sparkSession
    blocks = settled(word_blocks(docs.select("doc_id", "teaches", "text")))
    n = blocks.agg(F.sum(F.expr("aggregate(taught, 0L, (a, b) -> a + b)"))).first()[0] or 0
    counts = blocks.select(F.explode(F.arrays_zip("words", "taught")).alias("x")).filter("x.taught > 0").groupBy("x.words").agg(F.sum("x.taught").alias("n"))
    frequent = F.collect_list(F.when(F.col("n") > COMMON_SHARE * n, F.struct("words", "n")))  # at most 1 / COMMON_SHARE words
    n_words, frequent = counts.agg(F.count("*"), frequent).first()
    common = {r.words: r.n for r in frequent}
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // PART_WORDS)

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pairs = Pairs(batch, row, n_parts, common)
                number = batch["block"][row].as_py()
                sent = [
                    {"block": number, "part": part, "words": pairs.words[pairs.word[at]].tobytes(), "before": pairs.before[at].astype(np.uint32).tobytes(), "taught": pairs.taught[at].astype(np.uint32).tobytes()}
                    for part, at in pairs.parts.items()
                ]
                yield pa.RecordBatch.from_pylist(sent, pa.schema([("block", pa.int64()), ("part", pa.int64()), *((c, pa.binary()) for c in ("words", "before", "taught"))]))

    def answer(asked: pa.Table) -> pa.Table:
        numbers, parts = asked["block"].to_pylist(), asked["part"].to_pylist()
        words, before, taught = ([np.frombuffer(x.as_py(), kind).astype(np.int64) for x in asked[c]] for c, kind in (("words", np.int64), ("before", np.uint32), ("taught", np.uint32)))
        with tempfile.TemporaryDirectory() as folder:
            Trie.write(folder, np.concatenate(words), np.concatenate(before), np.concatenate(taught), common, n, n_words)
            trie = Trie(folder)
            found = [trie.search(w, b) for w, b in zip(words, before)]
        return pa.table({"block": numbers, "part": parts, "totals": [t.tobytes() for t, _ in found], "weights": [w.tobytes() for _, w in found]})

    def score(_, block: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = Pairs(block, 0, n_parts, common)
        totals, weights = np.zeros(len(pairs.words), np.int64), np.zeros(len(pairs.word))
        for part, total, weight in zip(*(answers[c].to_pylist() for c in ("part", "totals", "weights"))):
            at = pairs.parts[part]
            totals[pairs.word[at]] = np.frombuffer(total, np.int64)
            weights[at] = np.frombuffer(weight, np.uint16)
        starts = np.cumsum(pairs.lengths) - pairs.lengths
        # Every token but the end stands before another one, and the end stands before the first.
        context = np.log10((totals + PRIOR) / (n + PRIOR))[pairs.text]
        ids = block["ids"].combine_chunks()
        return pa.table(
            {
                "doc_id": ids.flatten(),
                "n_tokens": pairs.lengths,
                "n_known": np.add.reduceat((totals > 0).astype(np.int64)[pairs.text], starts),
                "base_score": np.add.reduceat(np.log10(totals + 1)[pairs.text], starts) - pairs.lengths * np.log10(n + n_words + 1),
                "score": np.add.reduceat(-weights[pairs.place] / STEPS - context, starts),
            }
        )

    asked = blocks.select("block", "ids", "teaches", "lengths", "words", "text").mapInArrow(ask, "block long, part long, words binary, before binary, taught binary")
    answers = asked.groupBy("part").applyInArrow(answer, "block long, part long, totals binary, weights binary")
    scored = blocks.drop("taught").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {type_of(docs, 'doc_id')}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
