"""Gold layer: business metrics from Silver payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions.parsing import utc_date
from paysift.operators import history as H
from paysift.operators.joins import attach_metrics, enrich_with_unknown, point_in_time_join
from paysift.operators.metrics import failure_rate, transaction_metrics
from paysift.operators.running import running_totals
from paysift.plans import silver as S
from paysift.session import shared_dir, warehouse_dir
from paysift.sources import feeds
from paysift.sources.tables import materialize, store_and_reload

METRICS = ("nb_transactions", "nb_success", "nb_failed", "revenue", "avg_basket", "failure_rate")
TOP_MERCHANTS = 10


def daily_kpis(tx: DataFrame) -> DataFrame:
    """Metrics per event day (UTC), channel and currency; late payments count on their day."""
    return transaction_metrics(tx, [utc_date(F.col("event_ts")).alias("event_date"), "channel", "currency"])


def merchant_daily(tx: DataFrame) -> DataFrame:
    """Metrics per merchant, event day and currency."""
    return transaction_metrics(tx, ["merchant_id", utc_date(F.col("event_ts")).alias("event_date"), "currency"])


def merchant_performance(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Metrics and first/last payment per merchant and currency, with merchant attributes.

    Aggregated before the join, so the join sees one row per merchant and
    currency; the left join keeps unlisted merchants' revenue.
    """
    metrics = transaction_metrics(
        tx,
        ["merchant_id", "currency"],
        [F.min("event_ts").alias("first_transaction_at"), F.max("event_ts").alias("last_transaction_at")],
    )
    enriched = enrich_with_unknown(metrics, merchants, "merchant_id", "merchant_name")
    return enriched.select(
        "merchant_id",
        "currency",
        *METRICS[:-1],
        "failure_rate",
        "first_transaction_at",
        "last_transaction_at",
        "merchant_name",
        "category",
        "city",
        "onboarded_at",
        "is_known_merchant",
    )


def customer_360(tx: DataFrame, history: DataFrame) -> DataFrame:
    """Each current customer with metrics per currency; customers who never paid keep one NULL row."""
    current = H.scd2_current(history).drop("current_since")
    metrics = transaction_metrics(
        tx,
        ["customer_id", "currency"],
        [F.min("event_ts").alias("first_transaction_at"), F.max("event_ts").alias("last_transaction_at")],
    )
    joined = attach_metrics(current, metrics, "customer_id")
    return joined.select(
        "customer_id",
        *H.CUSTOMER_ATTRIBUTES,
        "currency",
        *METRICS,
        "first_transaction_at",
        "last_transaction_at",
    )


def top_merchants(tx: DataFrame, k: int = TOP_MERCHANTS) -> DataFrame:
    """The ``k`` merchants with the highest successful revenue per currency.

    The rank filter is planned as a per-task top-k before the shuffle.
    """
    success = tx.filter(F.col("status") == "SUCCESS")
    rev = success.groupBy("currency", "merchant_id").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("nb_success")
    )
    w = Window.partitionBy("currency").orderBy(F.col("revenue").desc(), F.col("merchant_id").asc())
    ranked = rev.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("currency", F.col("rank").cast("int"), "merchant_id", "revenue", "nb_success")


def late_payment_days(tx: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per event day: payments, late ones (landed over a day after), and the worst lateness."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("event_ts")
    late = lag_us > F.lit(late_after_hours * 3_600_000_000)
    return tx.groupBy(utc_date(F.col("event_ts")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, lag_us / F.lit(3_600_000_000.0))).alias("max_lateness_hours"),
    )


def with_version(tx: DataFrame, history: DataFrame) -> DataFrame:
    """Payments with the customer version valid at payment time (``v_*`` columns)."""
    return point_in_time_join(tx, history, "customer_id", "event_ts")


def city_daily(tx_with_version: DataFrame) -> DataFrame:
    return transaction_metrics(
        tx_with_version,
        [utc_date(F.col("event_ts")).alias("event_date"), F.col("v_city").alias("city"), "currency"],
    )


def kyc_level_revenue_df(tx_with_version: DataFrame) -> DataFrame:
    return transaction_metrics(
        tx_with_version,
        [F.col("v_kyc_level").alias("kyc_level"), "currency"],
        [F.count_distinct("customer_id").alias("n_customers")],
    )


# Named jobs -----------------------------------------------------------------


def gold_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, revenue, basket and failure rate per channel and currency, stored."""
    dest = f"{warehouse_dir(spark, root)}/gold_daily_kpis"
    return store_and_reload(spark, daily_kpis(S.silver_transactions_df(spark, root)), dest)


def gold_merchant_performance(spark: SparkSession, root: str) -> DataFrame:
    """Merchant metrics with attributes and a known-merchant flag, stored."""
    tx = S.silver_transactions_df(spark, root)
    merchants = S.silver_merchants_df(feeds.merchant_feed(spark, root))
    dest = f"{warehouse_dir(spark, root)}/gold_merchant_performance"
    return store_and_reload(spark, merchant_performance(tx, merchants), dest)


def gold_customer_360(spark: SparkSession, root: str) -> DataFrame:
    """Current customers with their payment metrics per currency, stored."""
    tx = S.silver_transactions_df(spark, root)
    hist = H.scd2_history(feeds.customer_cdc(spark, root))
    dest = f"{warehouse_dir(spark, root)}/gold_customer_360"
    return store_and_reload(spark, customer_360(tx, hist), dest)


def agg_merchant_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily merchant aggregate of the star schema, stored partitioned by event day."""
    dest = f"{warehouse_dir(spark, root)}/agg_merchant_daily"
    df = merchant_daily(S.silver_transactions_df(spark, root))
    return store_and_reload(spark, df, dest, partition_by=["event_date"])


def top_merchants_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return top_merchants(S.silver_transactions_df(spark, root))


def point_in_time_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each clean payment with the customer's city and level at payment time."""
    tx = materialize(S.silver_transactions_df(spark, root).select("transaction_id", "customer_id", "event_ts"), "silver")
    hist = H.scd2_history(feeds.customer_cdc(spark, root))
    joined = with_version(tx, hist)
    return joined.select(
        "transaction_id",
        "customer_id",
        "event_ts",
        F.col("v_start_seq").alias("version_start_seq"),
        F.col("v_city").alias("city"),
        F.col("v_kyc_level").alias("kyc_level"),
    )


def city_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily metrics per customer city at payment time and currency."""
    tx = materialize(S.silver_transactions_df(spark, root), "silver")
    hist = H.scd2_history(feeds.customer_cdc(spark, root))
    return city_daily(with_version(tx, hist))


def kyc_level_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Metrics per KYC level at payment time and currency, with distinct customers."""
    tx = materialize(S.silver_transactions_df(spark, root), "silver")
    hist = H.scd2_history(feeds.customer_cdc(spark, root))
    return kyc_level_revenue_df(with_version(tx, hist))


def merchant_category_daily(spark: SparkSession, root: str) -> DataFrame:
    """Metrics per merchant category, event day and currency; unlisted merchants fall under NULL.

    Payments are first reduced to one row per merchant, day and currency; only
    those partial sums meet the merchant reference, then roll up by category.
    """
    tx = S.silver_transactions_df(spark, root)
    success = F.col("status") == "SUCCESS"
    per_merchant = tx.groupBy("merchant_id", utc_date(F.col("event_ts")).alias("event_date"), "currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(success).alias("s"),
        F.count_if(F.col("status") == "FAILED").alias("f"),
        F.sum(F.when(success, F.col("amount"))).alias("rev"),
    )
    merchants = S.silver_merchants_df(feeds.merchant_feed(spark, root)).select("merchant_id", "category")
    joined = per_merchant.join(merchants, on="merchant_id", how="left")
    g = joined.groupBy("category", "event_date", "currency").agg(
        F.sum("n").alias("nb_transactions"),
        F.sum("s").alias("nb_success"),
        F.sum("f").alias("nb_failed"),
        F.sum("rev").cast("decimal(22,2)").alias("revenue"),
    )
    avg = F.try_divide(F.col("revenue"), F.col("nb_success").cast("decimal(20,0)")).cast("decimal(16,6)")
    return g.select(
        "category", "event_date", "currency", "nb_transactions", "nb_success", "nb_failed", "revenue",
        avg.alias("avg_basket"), failure_rate(F.col("nb_failed"), F.col("nb_transactions")).alias("failure_rate"),
    )


def first_payment_lag(tx: DataFrame, history: DataFrame) -> DataFrame:
    """Per customer the hours from account creation to the first successful payment.

    The creation time is that of the customer's first version; deleted customers
    count too. The lag is negative when the payment came first and NULL when
    either time is missing.
    """
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(*H.version_order(history)))
    created = history.withColumn("_place", place).filter("_place = 1").select("customer_id", "created_at")
    paid = tx.filter(F.col("status") == "SUCCESS").groupBy("customer_id").agg(F.min("event_ts").alias("first_payment_at"))
    lag = (F.unix_micros("first_payment_at") - F.unix_micros("created_at")) / 3_600_000_000
    return created.join(paid, "customer_id", "left").withColumn("lag_hours", lag)


def customer_first_payment_lag(spark: SparkSession, root: str) -> DataFrame:
    """Time from account creation to first successful payment per customer."""
    return first_payment_lag(S.silver_transactions_df(spark, root), H.scd2_history(feeds.customer_cdc(spark, root)))


def statements(tx: DataFrame) -> DataFrame:
    """Every successful payment in its merchant's and currency's order of time, with the running total."""
    paid = tx.filter(F.col("status") == "SUCCESS").select("merchant_id", "currency", "transaction_id", "event_ts", "amount")
    found = running_totals(paid, ["merchant_id", "currency"], ["event_ts", "transaction_id"], "amount")
    return found.select("merchant_id", "currency", "position", "transaction_id", "event_ts", "amount", "running_total")


def merchant_statements(spark: SparkSession, root: str) -> DataFrame:
    """Account statement per merchant and currency; late payments stand at their event time."""
    shared_dir(spark)
    return statements(S.silver_transactions_df(spark, root).checkpoint())  # sorting reads its input twice


def weekly_retention(tx: DataFrame) -> DataFrame:
    """Per week of first successful payment: how many of its customers paid again in each later week.

    Payments are first reduced to one row per customer and week, so the window over a
    customer holds no more rows than there are weeks.
    """
    week = F.date_trunc("week", "event_ts").cast("date")
    active = tx.filter(F.col("status") == "SUCCESS").select("customer_id", week.alias("week")).distinct()
    placed = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    since = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = placed.groupBy("cohort_week", since.alias("weeks_since")).agg(F.count(F.lit(1)).alias("n_active"))
    # All customers of a cohort paid in its own week, so that count is the cohort's size.
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_week"))
    sized = counts.withColumn("cohort_size", size)
    return sized.select("cohort_week", "weeks_since", "cohort_size", "n_active", (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def weekly_customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each week's new paying customers who pay again in later weeks."""
    return weekly_retention(S.silver_transactions_df(spark, root))
