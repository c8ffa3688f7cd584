"""Star schema: customer, merchant and date dimensions and the payment fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.parsing import date_key, utc_date
from paysift.operators.history import HISTORY_COLUMNS, version_order
from paysift.operators.joins import UNKNOWN_MERCHANT_KEY, UNKNOWN_MERCHANT_NAME, point_in_time_join

FACT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "customer_sk",
    "merchant_key",
    "date_key",
    "event_ts",
    "amount",
    "currency",
    "channel",
    "status",
    "device_os",
)


def with_customer_sk(history: DataFrame) -> DataFrame:
    """Add ``customer_sk``, a stable text key per version: the same on every rebuild.

    Versions may share a ``start_seq``; their place among those is part of the key.
    """
    place = F.row_number().over(Window.partitionBy("customer_id", "start_seq").orderBy(*version_order(history)))
    return history.withColumn("customer_sk", F.md5(F.concat_ws("/", "customer_id", F.col("start_seq").cast("string"), place.cast("string"))))


def dim_customer(history: DataFrame) -> DataFrame:
    """One row per version with a surrogate key, its bounds and ``is_current``."""
    return with_customer_sk(history).select(
        "customer_sk",
        *HISTORY_COLUMNS,
        F.col("end_seq").isNull().alias("is_current"),
    )


def dim_merchant(merchants: DataFrame) -> DataFrame:
    """The merchant reference plus exactly one unknown member."""
    known = merchants.select(
        "merchant_id", "merchant_name", "category", "city", "onboarded_at", F.lit(False).alias("is_unknown_member")
    )
    unknown = merchants.sparkSession.range(1).select(
        F.lit(UNKNOWN_MERCHANT_KEY).alias("merchant_id"),
        F.lit(UNKNOWN_MERCHANT_NAME).alias("merchant_name"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("timestamp").alias("onboarded_at"),
        F.lit(True).alias("is_unknown_member"),
    )
    return known.unionByName(unknown)


def dim_date(tx: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last payment day, with date parts.

    Only two dates reach one task; the days themselves come from ``sequence``.
    """
    days = tx.select(utc_date(F.col("event_ts")).alias("date"))
    bounds = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    cal = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    paid = days.distinct().withColumn("has_payments", F.lit(True))
    dow = F.weekday("date") + 1
    return cal.join(paid, on="date", how="left").select(
        "date",
        date_key(F.col("date")).alias("date_key"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day_of_month"),
        dow.cast("int").alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
        F.coalesce(F.col("has_payments"), F.lit(False)).alias("has_payments"),
    )


def fact_transactions(tx: DataFrame, history: DataFrame, merchants_dim: DataFrame) -> DataFrame:
    """One row per Silver payment, keyed to its customer version, merchant member and day."""
    with_v = point_in_time_join(tx, with_customer_sk(history), "customer_id", "event_ts")
    listed = merchants_dim.select("merchant_id").distinct().withColumn("_listed", F.lit(True))
    joined = with_v.join(listed, on="merchant_id", how="left")
    return joined.select(
        "transaction_id",
        "customer_id",
        F.col("v_customer_sk").alias("customer_sk"),
        F.when(F.col("_listed"), F.col("merchant_id")).otherwise(F.lit(UNKNOWN_MERCHANT_KEY)).alias("merchant_key"),
        date_key(utc_date(F.col("event_ts"))).alias("date_key"),
        "event_ts",
        "amount",
        "currency",
        "channel",
        "status",
        "device_os",
    )
