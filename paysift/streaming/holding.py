"""Holding clean payments until their merchant's record is delivered.

Two streams keep three tables below one folder:

* ``deliveries`` - the merchants of each batch of merchant records, with their
  earliest landing time in it;
* ``held`` - every payment that landed before its merchant's record was read;
* ``cleared`` - payments of delivered merchants: at once where the merchant was
  known, else when the delivery that names it for the first time is read.

Each batch writes only its own partitions, so a repeated batch replaces what it wrote
before. A held payment notes whether it waits for a later delivery (``waiting``);
only those are released by one, which is why each payment is cleared exactly once.
``keep_held_payments`` runs the streams one after the other; they must not overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.plans.silver import SILVER_COLUMNS
from paysift.sources import feeds
from paysift.sources.tables import read_stored, write_partitions
from paysift.streaming.payments import SILVER_STORE_SCHEMA, stream_payments
from paysift.streaming.sources import read_landed, run_available

PAYMENT_SCHEMA = SILVER_STORE_SCHEMA.rsplit(", event_date", 1)[0]
DELIVERY_SCHEMA = "merchant_id string, delivered_at timestamp, _batch int"
HELD_SCHEMA = f"{PAYMENT_SCHEMA}, waiting boolean, _batch int"
CLEARED_SCHEMA = f"{PAYMENT_SCHEMA}, released_at timestamp, _by string, _batch int"


class HoldingUpkeep:
    """Handlers of the two streams; calling it with new Silver rows holds or clears them."""

    def __init__(self, store: str):
        self.held, self.cleared, self.deliveries = f"{store}/held", f"{store}/cleared", f"{store}/deliveries"

    def delivered(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Each delivered merchant's earliest landing time, from the batches ``before`` one."""
        rows = read_stored(spark, self.deliveries, DELIVERY_SCHEMA)
        if before is not None:
            rows = rows.filter(F.col("_batch") < before)
        return rows.groupBy("merchant_id").agg(F.min("delivered_at").alias("delivered_at"))

    def __call__(self, new: DataFrame, batch_id: int, silver: str) -> None:
        """Payments of a batch: hold those that landed before their merchant, clear those of known merchants."""
        placed = new.select(*SILVER_COLUMNS).join(self.delivered(new.sparkSession), "merchant_id", "left").select(*SILVER_COLUMNS, "delivered_at")
        at_once = F.coalesce(F.col("delivered_at") <= F.col("ingested_at"), F.lit(False))
        held = placed.filter(~at_once).select(*SILVER_COLUMNS, F.col("delivered_at").isNull().alias("waiting"), F.lit(batch_id).alias("_batch"))
        write_partitions(held, self.held, ["_batch"])
        released_at = F.when(~at_once, F.col("delivered_at")).alias("released_at")
        cleared = placed.filter("delivered_at IS NOT NULL").select(*SILVER_COLUMNS, released_at, F.lit("payment").alias("_by"), F.lit(batch_id).alias("_batch"))
        write_partitions(cleared, self.cleared, ["_by", "_batch"])

    def deliver(self, batch: DataFrame, batch_id: int) -> None:
        """Merchant records of a batch: release the payments that wait for a merchant it names for the first time."""
        spark = batch.sparkSession
        arrived = batch.groupBy("merchant_id").agg(F.min("landed_at").alias("delivered_at"))
        write_partitions(arrived.withColumn("_batch", F.lit(batch_id)), self.deliveries, ["_batch"])
        first = read_stored(spark, self.deliveries, DELIVERY_SCHEMA).filter(F.col("_batch") == batch_id).drop("_batch")
        first = first.join(self.delivered(spark, before=batch_id), "merchant_id", "left_anti")
        waiting = read_stored(spark, self.held, HELD_SCHEMA).filter("waiting")
        released_at = F.when(F.col("delivered_at") > F.col("ingested_at"), F.col("delivered_at")).alias("released_at")
        released = waiting.join(first, "merchant_id").select(*SILVER_COLUMNS, released_at, F.lit("merchant").alias("_by"), F.lit(batch_id).alias("_batch"))
        write_partitions(released, self.cleared, ["_by", "_batch"])


def keep_held_payments(spark: SparkSession, payments: str, merchants: str, store: str) -> None:
    """Read what has landed in both folders and bring the tables below ``store`` up to date."""
    upkeep = HoldingUpkeep(store)
    run_available(stream_payments(spark, payments, f"{store}/silver", f"{store}/quarantine", f"{store}/_checkpoints/payments", on_new_rows=upkeep))
    records = read_landed(spark, merchants, feeds.MERCHANT_FEED_SCHEMA)
    writer = records.writeStream.foreachBatch(upkeep.deliver).option("checkpointLocation", f"{store}/_checkpoints/merchants")
    run_available(writer.trigger(availableNow=True).start())


def read_cleared(spark: SparkSession, store: str) -> DataFrame:
    """Payments whose merchant is delivered, with ``released_at`` where they were held before."""
    return read_stored(spark, f"{store}/cleared", CLEARED_SCHEMA).select(*SILVER_COLUMNS, "released_at")


def read_held(spark: SparkSession, store: str) -> DataFrame:
    """Every payment ever held, when it was held and when its merchant's first record released it.

    A payment that only waited for a record which had landed before it, but was read
    later, was never held.
    """
    held = read_stored(spark, f"{store}/held", HELD_SCHEMA).join(HoldingUpkeep(store).delivered(spark), "merchant_id", "left")
    real = F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("ingested_at"))
    return held.filter(real).select("transaction_id", "merchant_id", "event_ts", F.col("ingested_at").alias("held_at"), F.col("delivered_at").alias("released_at"))
