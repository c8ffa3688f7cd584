"""Mixing sources to target weights by fixed-length blocks of words.

The words of each source, laid end to end, are cut into blocks of equal length.
A mix is a sequence of slots, grouped into output shards. Which source fills a
slot is drawn so that the counts of a shard follow a multinomial draw given the
totals (a pseudorandom permutation of all slots), so the totals themselves meet
the targets exactly. The n-th slot of a source takes the block that the source's
own pseudorandom permutation puts n-th; after its last block a source starts
over. Slots and blocks meet in a join on the block's index: nothing is sorted
globally, and a shard can be drawn again by itself.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm.common import per_batch, settled, texts_of, type_of

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def shuffled(index: np.ndarray, n: np.ndarray | int, key: np.ndarray | int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(n)``, chosen by ``key``, sends ``index``.

    A four-round Feistel network over the next even power of two; values that
    land outside ``range(n)`` go through it again.
    """
    n, key = (np.broadcast_to(np.asarray(x, np.uint64), np.shape(index)) for x in (n, key))
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(n, 2).astype(np.float64) + 1)) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    at = np.asarray(index, np.uint64).copy()
    todo = np.ones(at.shape, bool)
    while todo.any():
        h, m = half[todo], mask[todo]
        left, right = at[todo] >> h, at[todo] & m
        for round_key in MULTIPLIERS:
            mixed = (right + key[todo] + round_key) * MULTIPLIERS[0]
            mixed = (mixed ^ (mixed >> np.uint64(29))) * MULTIPLIERS[1]
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        at[todo] = (left << h) | right
        todo = at >= n
    return at.astype(np.int64)


def mix_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> pd.DataFrame:
    """Target size per source, from ``source`` and ``source_size``.

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size by them. No target exceeds ``most`` times its source; what is
    left over goes to the others by weight until none is above. The number of
    sources bounds what comes to the driver.
    """
    found = sorted(((r.source, r.source_size) for r in sizes.collect()), key=lambda x: (x[0] is None, str(x[0]).encode()))
    table = pd.DataFrame({"source": [s for s, _ in found], "source_size": np.array([n for _, n in found], np.int64)})
    weight = np.resize(np.array(weights, float), len(table))
    size, limit = table["source_size"].to_numpy(float), most * table["source_size"].to_numpy(float)
    target, free = np.zeros(len(table)), size > 0
    while free.any():
        rest = size.sum() - target[~free].sum()
        target[free] = rest * weight[free] / weight[free].sum()
        over = free & (target > limit)
        if not over.any():
            break
        target[over] = limit[over]
        free &= ~over
    return table.assign(target=target)


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words) of every document; a null text has none."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = pa.array([len(t.split()) for t in texts_of(batch)], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), words], ["doc_id", "source", "size"])

    schema = f"doc_id {type_of(docs, 'doc_id')}, source {type_of(docs, 'source')}, size long"
    return docs.select("doc_id", "source", "text").mapInArrow(per_batch(count), schema)


def laid_out(sizes: DataFrame, rows_per_run: int = 20_000) -> DataFrame:
    """Add ``start``, the number of words of the same source before each document.

    Documents are dealt into runs by a hash of their identifier, whatever the
    source, so one large source is summed in many pieces.
    """
    n_runs = max(1, sizes.count() // rows_per_run)
    runs = sizes.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(n_runs)))
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        runs.groupBy("source", "run")
        .agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("of"), F.col("run").alias("in_run"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("source", "run").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = runs.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return placed.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("in_run"))).select(
        "doc_id", "source", "size", (F.col("start") + F.col("offset")).alias("start")
    )


def drawn_blocks(spark: SparkSession, targets: pd.DataFrame, block: int, shard_blocks: int, seed: int) -> DataFrame:
    """The mix itself: ``shard``, ``position``, ``source_no`` and ``block`` of every slot."""
    size = targets["source_size"].to_numpy()
    n_blocks = -(-size // block)
    draws = np.rint(targets["target"].to_numpy() / np.maximum(size, 1) * n_blocks).astype(np.int64)
    ends = np.cumsum(draws)
    n_slots = int(ends[-1]) if len(ends) else 0

    def fill(batch: pa.RecordBatch) -> pa.RecordBatch:
        slot = batch.column("id").to_numpy()
        drawn = shuffled(slot, n_slots, seed)
        source = np.searchsorted(ends, drawn, side="right")
        nth, n = drawn - (ends - draws)[source], n_blocks[source]
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (slot // shard_blocks, slot % shard_blocks, source, shuffled(nth % n, n, seed + 1 + source))],
            ["shard", "position", "source_no", "block"],
        )

    return spark.range(n_slots).mapInArrow(per_batch(fill), "shard long, position long, source_no long, block long")


def mixed_pieces(docs: DataFrame, block: int = 128, shard_blocks: int = 4096, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """What a mix takes of each document, and the sources' sizes and targets.

    The first table has a row per document and block it reaches into:
    ``doc_id``, ``source_no``, ``size`` (words of the document), ``first`` and
    ``words`` (the piece, in words of the document) and ``times`` (how often the
    mix takes it, 0 to 3). Documents without words have one piece of no words.
    The second has ``source_no``, ``source``, ``source_size`` and ``target``.
    """
    spark = docs.sparkSession
    placed = settled(laid_out(settled(sized(docs))))
    targets = mix_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")))
    schema = f"source_no long, source {type_of(docs, 'source')}, source_size long, target double"
    rows = [(i, r.source, int(r.source_size), float(r.target)) for i, r in enumerate(targets.itertuples())]
    sources = spark.createDataFrame(rows, schema)
    last = F.greatest(F.col("start") + F.col("size") - 1, F.col("start"))
    pieces = (
        placed.join(sources.select("source_no", F.col("source").alias("of")), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source_no", "size", "start", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor(last / block))).alias("block"))
        .withColumn("first", F.greatest(F.col("block") * block - F.col("start"), F.lit(0)))
        .withColumn("words", F.least((F.col("block") + 1) * block - F.col("start"), F.col("size")) - F.col("first"))
    )
    times = drawn_blocks(spark, targets, block, shard_blocks, seed).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    taken = pieces.join(times, ["source_no", "block"], "left").withColumn("times", F.coalesce("times", F.lit(0)))
    return taken.select("doc_id", "source_no", "size", "first", "words", "times"), sources


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document its ``size``, its source's ``source_size`` and ``target``, and the words ``taken``.

    Repeats count as often as they are taken. One row per ``doc_id``; rows that
    repeat an identifier are summed. A null ``source`` is a source of its own.
    """
    pieces, sources = mixed_pieces(docs)
    taken = pieces.groupBy("doc_id", "source_no").agg(
        F.sum("words").alias("size"), F.sum(F.col("words") * F.col("times")).alias("taken")
    )
    return taken.join(sources, "source_no").select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document comes back once for each time that some of it is taken, its
    ``text`` cut to the words taken that time; documents of which nothing is
    taken, or which have no words, are left out.
    """
    pieces, _ = mixed_pieces(docs)
    cuts = (
        pieces.filter("times > 0 AND words > 0")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.max("size").alias("size"), F.collect_list(F.struct("first", "words", "times")).alias("pieces"))
    )
    others = [c for c in docs.columns if c != "text"]
    whole = docs.select(F.col("doc_id").alias("id"), "text", F.struct(*others).alias("doc"))
    joined = whole.join(cuts.hint("shuffle_hash"), "id").select("doc", "text", "size", "pieces")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, texts = [], []
        for row, (text, size, parts) in enumerate(zip(texts_of(batch), batch["size"].to_pylist(), batch["pieces"].to_pylist())):
            spans = None
            for time in range(1, max(p["times"] for p in parts) + 1):
                now = sorted((p["first"], p["first"] + p["words"]) for p in parts if p["times"] >= time)
                if sum(b - a for a, b in now) < size:
                    spans = spans or [m.span() for m in WORD.finditer(text)]
                    texts.append(b"\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in joined_ranges(now)))
                else:
                    texts.append(text)
                rows.append(row)
        return pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(rows, pa.int64())), pa.array(texts, pa.binary()).cast(pa.string())], ["doc", "text"])

    mixed = joined.mapInArrow(per_batch(cut), f"doc {type_of(whole, 'doc')}, text string")
    return mixed.select(*[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def joined_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with neighbours that touch made one."""
    out: list[tuple[int, int]] = []
    for a, b in ranges:
        if out and out[-1][1] == a:
            out[-1] = (out[-1][0], b)
        else:
            out.append((a, b))
    return out
