"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.session import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def short_batches(spark: SparkSession, most: int = 1000) -> None:
    """Hand at most ``most`` rows at a time to Python: with whole texts, the usual 10,000 rows fill a worker's memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= most:
        spark.conf.set(key, str(most))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    Later steps read the stored rows, so they see the same partitions and order
    each time, and a lost executor costs no recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased.

    ``lower`` is fast but also changes letters such as É; it is right where the
    characters outside ASCII stay the same under it, and ``translate`` does the rest.
    """
    others = F.regexp_replace(text, r"[\x00-\x7F]+", "")
    plain = (F.octet_length(text) == F.char_length(text)) | (others == F.lower(others))
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def with_likely(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``df`` with ``likely``: false where ``column`` is surely not among the ``values`` of that name.

    This spares a join that would shuffle all of ``df`` for a few matches. It
    broadcasts a bitmap of 2**24 hash buckets, at most 262,144 rows of 64 bits
    however large the tables are.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(1 << 24))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bucket.bitwiseAND(63).cast("int"))
    ones = values.select(F.shiftright(bucket, 6).alias("bitmap_word"), one.alias("one"))
    bitmap = F.broadcast(ones.groupBy("bitmap_word").agg(F.bit_or("one").alias("bitmap")))
    marked = df.withColumn("bitmap_bucket", bucket).join(bitmap, F.shiftright("bitmap_bucket", 6) == F.col("bitmap_word"), "left")
    hit = F.getbit("bitmap", F.col("bitmap_bucket").bitwiseAND(63).cast("int")) == 1
    return marked.select(*df.columns, F.coalesce(hit, F.lit(False)).alias("likely"))


def likely_in(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is among ``values``, and a few others."""
    return with_likely(df, column, values).filter("likely").drop("likely")


def absent_from(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """An anti-join that shuffles only the rows that may have a match."""
    marked = with_likely(df, column, values)
    doubtful = marked.filter("likely").join(values.select(column), column, "left_anti")
    return marked.filter("NOT likely").select(*df.columns).union(doubtful.select(*df.columns))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of every text of a batch; null counts as empty.

    On UTF-8 bytes, ``lower`` changes A-Z only and ``split`` cuts at exactly the
    six ASCII white-space characters.
    """
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def per_batch(make: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that turns each non-empty batch into one of ``make``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                yield make(batch.slice(start, 1000))

    return run


def type_of(df: DataFrame, column: str) -> str:
    """The column's type as written in a schema string."""
    return df.schema[column].dataType.simpleString()
