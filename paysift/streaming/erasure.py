"""Erasing the personal data of deleted customers from the stored change log and history.

A customer is deleted when the last of its changes is a delete. Its names and phone
numbers are removed from every stored change, and the history of the customers
concerned is built again, so no later refresh brings them back. What is left to do is
read off the tables themselves: an interrupted run is completed by the next one, and
a run with nothing to erase writes nothing. The landed files are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.history import cdc_latest_state
from paysift.session import shared_dir
from paysift.sources.rewrite import finish_rewrites, rewrite_parts
from paysift.streaming.history import HISTORY_LAYOUT, stored_versions

PERSONAL = ("full_name", "phone")
LOG_LAYOUT = (("_bucket", "_batch"), 2)


def deleted_customers(changes: DataFrame) -> DataFrame:
    """``customer_id`` of customers in the log who are not customers now; one who came back is."""
    current = cdc_latest_state(changes).select("customer_id")
    return changes.select("customer_id").distinct().join(current, "customer_id", "left_anti")


def erase_deleted(spark: SparkSession, log: str, history: str) -> None:
    """Erase deleted customers from the tables that ``stream_history`` keeps; it must not run meanwhile.

    Only partitions that hold such data are rewritten.
    """
    shared_dir(spark)
    finish_rewrites(spark, log, *LOG_LAYOUT)
    finish_rewrites(spark, history, *HISTORY_LAYOUT)
    changes = spark.read.parquet(log)
    gone = deleted_customers(changes).checkpoint()
    known = " OR ".join(f"{c} IS NOT NULL" for c in PERSONAL)

    held = changes.filter(known).join(gone, "customer_id", "left_semi").select("_bucket", "_batch").distinct()
    if not held.isEmpty():
        rows = changes.join(held, ["_bucket", "_batch"], "left_semi").join(gone.withColumn("_gone", F.lit(True)), "customer_id", "left")
        erased = [F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in changes.columns]
        rewrite_parts(rows.select(*erased), log, *LOG_LAYOUT)

    stored = spark.read.parquet(history)
    stale = stored.filter(known).join(gone, "customer_id", "left_semi").select("_bucket").distinct().checkpoint()
    if not stale.isEmpty():
        rows = spark.read.parquet(log).join(stale, "_bucket", "left_semi")
        rewrite_parts(stored_versions(rows).select(*stored.columns), history, *HISTORY_LAYOUT)
