"""Merging the small files that the payment stream leaves in Silver.

Each micro-batch writes files of its own for every event day it touches. Compaction
brings the finished batches of a day together in few files. Rows keep their values; only the
batch number that their folder carries changes, to ``MERGED``, which no batch has. A
batch that the stream has not committed yet, and may repeat, keeps its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.plans.silver import SILVER_COLUMNS
from paysift.session import shared_dir
from paysift.sources.rewrite import finish_rewrites, rewrite_parts
from paysift.sources.tables import path_exists, read_stored
from paysift.streaming.payments import SILVER_LAYOUT, SILVER_STORE_SCHEMA

MERGED = -1
TARGET_BYTES = 128 * 1024 * 1024


def committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """Number of the last batch that a stream has committed, -1 without any."""
    commits = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = commits.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(commits)] if fs.exists(commits) else []
    return max((int(n) for n in names if n.isdigit()), default=-1)


def day_files(spark: SparkSession, silver: str) -> DataFrame:
    """Per event day: its payments, files and bytes, and two sums of hashes that change with any row."""
    if not path_exists(spark, silver):
        return spark.createDataFrame([], "event_date date, n_rows bigint, n_files bigint, bytes bigint, hash_a decimal(38,0), hash_b decimal(38,0)")
    table = read_stored(spark, silver, SILVER_STORE_SCHEMA)
    hashes = [F.sum(F.xxhash64(F.lit(seed), *SILVER_COLUMNS).cast("decimal(38,0)")).alias(name) for seed, name in ((1, "hash_a"), (2, "hash_b"))]
    files = table.groupBy("event_date", "_metadata.file_path").agg(F.count(F.lit(1)).alias("n"), F.max("_metadata.file_size").alias("bytes"), *hashes)
    return files.groupBy("event_date").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"), F.sum("bytes").alias("bytes"), F.sum("hash_a").alias("hash_a"), F.sum("hash_b").alias("hash_b")
    )


def compact_days(spark: SparkSession, silver: str, checkpoint: str, target: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the event days that lie in more files than their size calls for.

    ``checkpoint`` is the payment stream's. An interrupted run is completed by the next
    one or by the stream, whichever starts first; a day in few files already is left alone.
    The stream may go on afterwards but must not run meanwhile. Returns per day its
    payments, its files before and after, and whether its rows are unchanged.
    """
    finish_rewrites(spark, silver, *SILVER_LAYOUT)
    shared_dir(spark)
    before = day_files(spark, silver).checkpoint()
    few = F.ceil(F.col("bytes") / target)
    due = before.filter(F.col("n_files") > few + 1).select("event_date", few.cast("int").alias("_files"))
    if not due.isEmpty():
        rows = read_stored(spark, silver, SILVER_STORE_SCHEMA).join(due, "event_date")
        merged = F.when(F.col("_batch") <= committed_batch(spark, checkpoint), MERGED).otherwise(F.col("_batch"))
        rows = rows.withColumn("_batch", merged).withColumn("_file", F.pmod(F.xxhash64("transaction_id"), "_files"))
        rewrite_parts(rows.repartition("event_date", "_batch", "_file").drop("_files", "_file"), silver, *SILVER_LAYOUT)
    after = day_files(spark, silver).select(
        "event_date", *[F.col(c).alias(f"{c}_after") for c in ("n_rows", "n_files", "hash_a", "hash_b")]
    )
    same = F.lit(True)
    for c in ("n_rows", "hash_a", "hash_b"):
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_after"))
    return before.join(after, "event_date", "left").select(
        "event_date",
        F.coalesce("n_rows_after", F.lit(0)).alias("n_rows"),
        F.col("n_files").alias("n_files_before"),
        F.coalesce("n_files_after", F.lit(0)).alias("n_files_after"),
        same.alias("rows_unchanged"),
    )
