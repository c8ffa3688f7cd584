"""Incremental upkeep of the customer history as change files land.

The change log stays the source of truth. Each micro-batch is appended to a
copy of the log partitioned by customer bucket (and batch, so a replay
replaces its own rows); then the history of the customers in the batch is built
from all their changes and stored as that batch's rows. Readers take each
customer's rows of its last batch. Stale, repeated or late events therefore never
overwrite newer versions, and no other customer's rows are written again.
``drop_superseded`` removes the rows that no reader takes any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift.operators.history import HISTORY_COLUMNS, scd2_history
from paysift.session import shared_dir
from paysift.sources import feeds
from paysift.sources.rewrite import finish_rewrites, rewrite_parts
from paysift.sources.tables import write_partitions
from paysift.streaming.sources import read_landed

DEFAULT_BUCKETS = 64
#: Partition columns of the stored history, and how many of them name what a rewrite replaces.
HISTORY_LAYOUT = (("_bucket", "_batch"), 1)


def customer_bucket(customer_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(buckets)).cast("int")


def stored_versions(changes: DataFrame) -> DataFrame:
    """The history of all customers in ``changes`` (rows of the log), as it is stored.

    Every row names the last batch of its customer. A customer without any
    version has one row without ``_version``, which supersedes earlier ones.
    """
    last = changes.groupBy(F.col("customer_id").alias("_customer"), "_bucket").agg(F.max("_batch").alias("_batch"))
    versions = scd2_history(changes.drop("_bucket", "_batch")).withColumn("_version", F.lit(True))
    found = last.join(versions, F.col("_customer").eqNullSafe(F.col("customer_id")), "left").drop("customer_id")
    return found.withColumnRenamed("_customer", "customer_id").select(*HISTORY_COLUMNS, "_version", "_bucket", "_batch")


def with_last_batch(stored: DataFrame) -> DataFrame:
    """``stored`` history rows with ``_last``, the batch whose rows count for their customer."""
    return stored.withColumn("_last", F.max("_batch").over(Window.partitionBy("_bucket", "customer_id")))


class HistoryUpkeep:
    def __init__(self, log: str, history: str, buckets: int = DEFAULT_BUCKETS):
        self.log = log
        self.history = history
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.withColumn("_bucket", customer_bucket(F.col("customer_id"), self.buckets)).withColumn(
            "_batch", F.lit(batch_id)
        )
        write_partitions(events, self.log, ["_bucket", "_batch"])
        touched = [r["_bucket"] for r in events.select("_bucket").distinct().collect()]
        if not touched:
            return
        log = spark.read.parquet(self.log).filter(F.col("_bucket").isin(touched))
        customers = events.select(F.col("customer_id").alias("_customer")).distinct()
        theirs = log.join(customers, F.col("customer_id").eqNullSafe(F.col("_customer")), "left_semi")
        write_partitions(stored_versions(theirs), self.history, ["_bucket", "_batch"])


def stream_history(
    spark: SparkSession,
    landing: str,
    log: str,
    history: str,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start an ``availableNow`` stream keeping the customer history current."""
    stream = read_landed(spark, landing, feeds.CUSTOMER_CDC_SCHEMA, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(HistoryUpkeep(log, history, buckets))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The current history: every customer's versions as its last batch left them."""
    return with_last_batch(spark.read.parquet(history)).filter("_version AND _batch = _last").select(*HISTORY_COLUMNS)


def drop_superseded(spark: SparkSession, history: str) -> int:
    """Rewrite the buckets that hold superseded rows without these; returns how many buckets.

    It must not run while the stream does. The next run completes an interrupted one.
    """
    shared_dir(spark)
    finish_rewrites(spark, history, *HISTORY_LAYOUT)
    stored = spark.read.parquet(history)
    rows = with_last_batch(stored)
    buckets = rows.filter("_batch < _last").select("_bucket").distinct().checkpoint()
    n_buckets = buckets.count()
    if n_buckets:
        rewrite_parts(rows.filter("_batch = _last").join(buckets, "_bucket", "left_semi").select(*stored.columns), history, *HISTORY_LAYOUT)
    return n_buckets
