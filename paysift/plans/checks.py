"""Cross-layer checks and approximate monitoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.parsing import utc_date
from paysift.operators import history as H
from paysift.operators import star as ST
from paysift.operators.approx import approx_distinct, approx_quantiles
from paysift.operators.quality import is_valid
from paysift.plans import gold as G
from paysift.plans import silver as S
from paysift.sources import feeds
from paysift.sources.tables import materialize


def layer_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines = quarantined + kept in Silver + copies dropped by deduplication."""
    tagged = S.tagged_payments(feeds.payment_lines(spark, root))
    per_file = tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~is_valid()).alias("n_quarantine"),
        F.count_if(is_valid()).alias("_n_valid"),
    )
    kept = S.clean_transactions(tagged).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_silver"))
    out = per_file.join(kept, on="source_file", how="left").fillna(0, ["n_silver"])
    out = out.withColumn("n_dropped", F.col("_n_valid") - F.col("n_silver"))
    return out.select(
        "source_file",
        "n_lines",
        "n_quarantine",
        "n_silver",
        "n_dropped",
        (F.col("n_lines") == F.col("n_quarantine") + F.col("n_silver") + F.col("n_dropped")).alias("balanced"),
    )


def silver_vs_gold_revenue_check(spark: SparkSession, root: str) -> DataFrame:
    """Per currency: Silver's successful revenue against every Gold table's.

    Silver is stored once and every Gold table is derived from the stored copy.
    """
    tx = materialize(S.silver_transactions_df(spark, root), "silver")
    hist = H.scd2_history(feeds.customer_cdc(spark, root))
    merchants = S.silver_merchants_df(feeds.merchant_feed(spark, root))
    success = F.col("status") == "SUCCESS"
    silver = tx.groupBy("currency").agg(
        F.sum(F.when(success, F.col("amount"))).alias("silver_revenue"),
        F.count_if(success).alias("silver_count"),
    )
    daily = G.daily_kpis(tx).groupBy("currency").agg(F.sum("revenue").alias("daily_revenue"))
    merchant = G.merchant_performance(tx, merchants).groupBy("currency").agg(F.sum("revenue").alias("merchant_revenue"))
    fact = (
        ST.fact_transactions(tx, hist, ST.dim_merchant(merchants))
        .filter(success)
        .groupBy("currency")
        .agg(F.sum("amount").alias("fact_revenue"))
    )
    customer = (
        G.customer_360(tx, hist)
        .filter(F.col("first_transaction_at").isNotNull())
        .groupBy("currency")
        .agg(F.sum("revenue").alias("customer_revenue"))
    )
    out = silver
    for part in (daily, merchant, fact, customer):
        out = out.join(part.withColumnRenamed("currency", "_of"), F.col("currency").eqNullSafe(F.col("_of")), "left").drop("_of")
    consistent = (
        F.col("daily_revenue").eqNullSafe(F.col("silver_revenue"))
        & F.col("merchant_revenue").eqNullSafe(F.col("silver_revenue"))
        & F.col("fact_revenue").eqNullSafe(F.col("silver_revenue"))
    )
    return out.select(
        "currency",
        "silver_revenue",
        "silver_count",
        "daily_revenue",
        "merchant_revenue",
        "fact_revenue",
        "customer_revenue",
        consistent.alias("consistent"),
    )


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct paying customers per event day and currency."""
    tx = S.silver_transactions_df(spark, root)
    return approx_distinct(
        tx, [utc_date(F.col("event_ts")).alias("event_date"), "currency"], "customer_id", 0.01, "approx_customers"
    )


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of successful amounts per currency."""
    tx = S.silver_transactions_df(spark, root).filter(F.col("status") == "SUCCESS")
    return approx_quantiles(tx, ["currency"], "amount", [50, 90, 99], 10_000, "decimal(12,2)")


def late_payment_days(spark: SparkSession, root: str) -> DataFrame:
    return G.late_payment_days(S.silver_transactions_df(spark, root))
