"""Silver layer: validated, typed and deduplicated payments; the quarantine; merchants."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.parsing import utc_date
from paysift.operators.bronze import parse_with_rescue
from paysift.operators.checks import assert_unique
from paysift.operators.dedup import dedup_keep_first, dedup_keep_latest
from paysift.operators.quality import is_valid, quarantine, tag_rejections
from paysift.session import warehouse_dir
from paysift.sources import feeds
from paysift.sources.tables import store_and_reload, write_table

SILVER_COLUMNS = (
    "transaction_id",
    "customer_id",
    "merchant_id",
    "amount",
    "currency",
    "channel",
    "status",
    "event_ts",
    "device_os",
    "source_file",
    "ingested_at",
)

MERCHANT_COLUMNS = ("merchant_id", "merchant_name", "category", "city", "onboarded_at")

# Order in which copies of one payment compete: first landed, then file, then line.
FIRST_COPY_ORDER = ("ingested_at", "source_file", "line_no")


def tagged_payments(lines: DataFrame) -> DataFrame:
    """Raw lines with their field text, typed values and rejection reasons."""
    return tag_rejections(parse_with_rescue(lines))


def clean_transactions(tagged: DataFrame) -> DataFrame:
    """Valid rows, one per ``transaction_id`` (first landed copy), typed columns.

    Validation comes before deduplication, so a rejected copy never hides a
    valid one.
    """
    valid = tagged.filter(is_valid())
    kept = dedup_keep_first(valid, ["transaction_id"], FIRST_COPY_ORDER)
    return kept.select(
        "transaction_id",
        "customer_id",
        "merchant_id",
        F.col("amount_clean").alias("amount"),
        "currency",
        "channel",
        "status",
        F.col("event_ts_clean").alias("event_ts"),
        "device_os",
        "source_file",
        "ingested_at",
    )


def silver_transactions_df(spark: SparkSession, root: str) -> DataFrame:
    """Silver payments computed from the payment lines (not stored)."""
    return clean_transactions(tagged_payments(feeds.payment_lines(spark, root)))


def quarantine_df(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(tagged_payments(feeds.payment_lines(spark, root)))


def write_silver(tagged: DataFrame, dest: str) -> None:
    """Store Silver, partitioned by event day, from tagged payments."""
    write_table(clean_transactions(tagged).withColumn("event_date", utc_date(F.col("event_ts"))), dest, partition_by=["event_date"])


def write_silver_and_quarantine(tagged: DataFrame, silver_dest: str, quarantine_dest: str) -> None:
    """Store Silver (partitioned by event day) and the quarantine from one tagged read."""
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_silver(tagged, silver_dest)
        write_table(quarantine(tagged), quarantine_dest)
    finally:
        tagged.unpersist()


def stored_silver(spark: SparkSession, root: str) -> DataFrame:
    """Build and store Silver and the quarantine; return stored Silver."""
    wh = warehouse_dir(spark, root)
    silver_dest, q_dest = f"{wh}/silver_transactions", f"{wh}/silver_transactions_quarantine"
    write_silver_and_quarantine(tagged_payments(feeds.payment_lines(spark, root)), silver_dest, q_dest)
    silver = spark.read.parquet(silver_dest).select(*SILVER_COLUMNS)
    assert_unique(silver, ["transaction_id"], "silver_transactions")
    return silver


def build_silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Clean, typed, deduplicated payments, stored with the quarantine beside them."""
    return stored_silver(spark, root)


def build_payment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every payment line breaking a rule, with its raw values and all its reasons."""
    wh = warehouse_dir(spark, root)
    return store_and_reload(spark, quarantine_df(spark, root), f"{wh}/silver_transactions_quarantine")


def silver_merchants_df(merchants: DataFrame) -> DataFrame:
    """Most recently delivered record per merchant (latest landing, then largest file)."""
    latest = dedup_keep_latest(merchants, ["merchant_id"], ["landed_at", "source_file"])
    return latest.select(*MERCHANT_COLUMNS)


def build_silver_merchants(spark: SparkSession, root: str) -> DataFrame:
    """The clean merchant reference, stored."""
    wh = warehouse_dir(spark, root)
    return store_and_reload(spark, silver_merchants_df(feeds.merchant_feed(spark, root)), f"{wh}/silver_merchants")
