"""Lines that many documents share: keep each only in the first document holding it.

Hashes of the lines are range-partitioned and sorted by hash, document and
position, so a very common line spreads over several partitions. One streaming
pass per partition finds the first document of each line; what a partition must
know of the ones before it is a single hash and document, exchanged as one row
per partition. The result is a compressed bitmap of kept lines per document:
texts are neither shuffled nor compared to find it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.common import per_batch, settled, texts_of, type_of

BLANK = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A 16-byte hash of the stripped, A-Z-lower-cased line, or None if it is too short."""
    line = line.strip(BLANK)
    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line.lower())


def line_keys(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``key``, ``doc_id`` and ``line`` (position) of every line long enough to compare."""

    def keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            (key, row, at)
            for row, text in enumerate(texts_of(batch))
            for at, line in enumerate(text.split(b"\n"))
            if (key := line_key(line, min_chars))
        ]
        key, row, at = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(key, pa.binary()), batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(at, pa.int32())],
            ["key", "doc_id", "line"],
        )

    return docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(per_batch(keys), f"key binary, doc_id {type_of(docs, 'doc_id')}, line int")


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Per document that loses lines: ``doc_id``, ``n_dropped`` and ``keep_bitmap``.

    A line counts as shared when at least two documents hold one with the same
    key of ``min_chars`` characters or more; all its copies go, except those in
    the document with the smallest ``doc_id``. The bitmap has a 1 for each kept
    line, first line first, and ends at the byte of the last dropped one; it is
    compressed with zlib. Documents without a ``doc_id`` neither own nor lose lines.
    """
    ordered = ["key", "doc_id", "line"]
    runs = settled(
        line_keys(docs, min_chars)
        .repartitionByRange(*ordered)
        .sortWithinPartitions(*ordered)
        .withColumn("run", F.spark_partition_id())
    )
    id_type = type_of(docs, "doc_id")

    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, object] = {}
        for batch in batches:
            if batch.num_rows:
                found = found or {"run": batch["run"][0], "first": batch["key"][0], "last": None}
                last = batch["key"][-1]
                if last != found["last"]:
                    found |= {"last": last, "owner": batch["doc_id"][pc.index(batch["key"], last).as_py()]}
        if found:
            yield pa.RecordBatch.from_pylist([{k: v.as_py() for k, v in found.items()}], schema=pa.schema([("run", pa.int32()), ("first", pa.binary()), ("last", pa.binary()), ("owner", batch["doc_id"].type)]))

    owners: dict[int, tuple[bytes, object]] = {}
    before: tuple[bytes, object] | None = None
    for run, first, last, owner in sorted(runs.mapInArrow(ends, f"run int, first binary, last binary, owner {id_type}").collect()):
        if before and before[0] == bytes(first):
            owners[run] = before
        if not (before and before[0] == bytes(last)):
            before = (bytes(last), owner)

    def later_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: tuple[bytes, object] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if current is None:
                current = owners.get(batch.column("run")[0].as_py())
            keys, ids = batch.column("key"), batch.column("doc_id")
            new = np.ones(batch.num_rows, bool)
            new[1:] = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
            starts = np.maximum.accumulate(np.where(new, np.arange(batch.num_rows), 0))
            owner = ids.take(pa.array(starts))
            if current and keys[0].as_py() == current[0]:
                owner = pc.if_else(pa.array(starts == 0), pa.scalar(current[1], ids.type), owner)
            current = (keys[-1].as_py(), owner[-1].as_py())
            yield batch.select(["doc_id", "line"]).filter(pc.not_equal(ids, owner))

    def bitmaps(batch: pa.RecordBatch) -> pa.RecordBatch:
        maps, counts = [], []
        for lines in batch.column("lines").to_pylist():
            keep = np.ones(max(lines) // 8 * 8 + 8, np.uint8)
            keep[lines] = 0
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            counts.append(len(keep) - int(keep.sum()))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(maps, pa.binary())], ["doc_id", "n_dropped", "keep_bitmap"]
        )

    dropped = runs.mapInArrow(later_copies, f"doc_id {id_type}, line int")
    return (
        dropped.groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
        .mapInArrow(per_batch(bitmaps), f"doc_id {id_type}, n_dropped long, keep_bitmap binary")
    )


def cut_documents(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc`` (all columns but the text), the ``text`` without shared lines, ``n_lines`` and ``n_dropped``."""
    maps = keep_bitmaps(docs, min_chars).select(F.col("doc_id").alias("id"), F.struct("n_dropped", "keep_bitmap").alias("cut"))
    whole = docs.select(F.col("doc_id").alias("id"), "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"))
    joined = whole.join(maps.hint("shuffle_hash"), "id", "left").select("doc", "text", "cut.*")

    def kept(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, n_lines = [], []
        for text, bits in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("keep_bitmap").to_pylist()):
            n_lines.append((text or b"").count(b"\n") + 1)
            if bits:
                lines = text.split(b"\n")
                keep = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))[: len(lines)].tolist()
                text = b"\n".join([x for x, k in zip(lines, keep) if k] + lines[len(keep) :])
            texts.append(text)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pc.fill_null(batch.column("n_dropped"), 0)],
            ["doc", "text", "n_lines", "n_dropped"],
        )

    schema = f"doc {type_of(whole, 'doc')}, text string, n_lines long, n_dropped long"
    return joined.mapInArrow(per_batch(kept), schema)


def drop_shared_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with shared lines cut from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A null or empty text is one empty line and stays as it is. All other columns
    pass through, whatever their names; columns already called ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    cut = cut_documents(docs, min_chars)
    return cut.select(*[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in names], "n_lines", "n_dropped")


def without_shared_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with shared lines cut from ``text``; every other column keeps its values."""
    cut = cut_documents(docs, min_chars)
    return cut.select(*[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
