"""Exploration of the raw payment feed: formats, copies, schema drift, time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import profile as P
from paysift.operators.bronze import evolve_schema, parse_with_rescue
from paysift.operators.joins import unknown_keys
from paysift.operators.quality import RULES, expectation_report as _expectation_report
from paysift.operators.quality import tag_unknown_references
from paysift.plans import silver as S
from paysift.sources import feeds

FUTURE_CUTOFF = "2099-01-01 00:00:00"


def bronze_df(spark: SparkSession, root: str) -> DataFrame:
    """Raw payments with field text, computed from the landed lines."""
    return parse_with_rescue(feeds.payment_lines(spark, root))


def duplicate_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    return P.duplicate_ids(bronze_df(spark, root))


def amount_format_issues(spark: SparkSession, root: str) -> DataFrame:
    return P.amount_format_issues(bronze_df(spark, root))


def corrupt_lines(spark: SparkSession, root: str) -> DataFrame:
    return P.corrupt_records(bronze_df(spark, root))


def future_events(spark: SparkSession, root: str, cutoff: str = FUTURE_CUTOFF) -> DataFrame:
    return P.future_events(bronze_df(spark, root), cutoff)


def column_appearance(spark: SparkSession, root: str, field: str = "device_os") -> DataFrame:
    return P.column_appearance(bronze_df(spark, root), field)


def status_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.value_counts(bronze_df(spark, root), "status")


def file_time_ranges(spark: SparkSession, root: str) -> DataFrame:
    return P.file_time_ranges(bronze_df(spark, root))


def amount_distribution(spark: SparkSession, root: str) -> DataFrame:
    return P.amount_distribution(bronze_df(spark, root))


def unknown_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchant ids used by readable lines but absent from the merchant feed."""
    records = bronze_df(spark, root).filter(~F.col("is_corrupt"))
    return unknown_keys(records, feeds.merchant_feed(spark, root), "merchant_id")


def unknown_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids used by readable lines and never inserted by the change feed."""
    records = bronze_df(spark, root).filter(~F.col("is_corrupt"))
    inserted = feeds.customer_cdc(spark, root).filter(F.col("op") == "INSERT")
    return unknown_keys(records, inserted, "customer_id")


def expectation_report(spark: SparkSession, root: str) -> DataFrame:
    return _expectation_report(S.tagged_payments(feeds.payment_lines(spark, root)), RULES)


def rejection_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines per file and reason; a line with two reasons counts under both."""
    tagged = S.tagged_payments(feeds.payment_lines(spark, root))
    exploded = tagged.select("source_file", F.explode("rejection_reasons").alias("reason"))
    return exploded.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n_lines"))


def strict_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine reasons plus an opt-in rule rejecting merchants the reference does not list."""
    tagged = S.tagged_payments(feeds.payment_lines(spark, root))
    strict = tag_unknown_references(tagged, feeds.merchant_feed(spark, root), "merchant_id")
    return strict.filter(F.size("rejection_reasons") > 0).select(
        "source_file", "line_no", "transaction_id", "merchant_id", "rejection_reasons"
    )


def merchant_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Merchants delivered more than once, and whether a re-delivery changed the record."""
    m = feeds.merchant_feed(spark, root)
    g = m.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_distinct(F.struct("merchant_name", "category", "city", "onboarded_at")).alias("n_versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct(F.struct("merchant_name")).alias("_n_names"),
    )
    return g.filter(F.col("n_deliveries") >= 2).select(
        "merchant_id",
        "n_deliveries",
        "n_versions",
        "first_landed_at",
        "last_landed_at",
        (F.col("n_versions") > 1).alias("changed"),
        (F.col("_n_names") > 1).alias("name_changed"),
    )


def feed_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """Fields seen in the payment lines, their JSON kinds, presence and first file."""
    return P.infer_feed_schema(feeds.payment_lines(spark, root))


def evolve_payment_schema(spark: SparkSession, root: str) -> DataFrame:
    """Readable payment lines with every field ever seen as its own text column."""
    return evolve_schema(feeds.payment_lines(spark, root))


# The sender is the last part of a payment file name: <feed>_<batch>_<close>_<sender>.json
SENDER_PATTERN = r"_([^_/]+)\.json$"


def sender_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per sender and landing day: lines received, lines rejected and the rejection rate.

    One pass over the tagged lines with a partial aggregate, so a sender with
    most of the traffic is summed on the map side.
    """
    tagged = S.tagged_payments(feeds.payment_lines(spark, root))
    keyed = tagged.select(
        F.regexp_extract("source_file", SENDER_PATTERN, 1).alias("sender"),
        F.to_date("ingested_at").alias("landed_date"),
        (F.size("rejection_reasons") > 0).alias("_rejected"),
        F.col("is_malformed").alias("_malformed"),
    )
    g = keyed.groupBy("sender", "landed_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("_rejected").alias("n_rejected"),
        F.count_if("_malformed").alias("n_unreadable"),
    )
    rate = F.round(F.try_divide(F.col("n_rejected").cast("decimal(20,0)"), F.col("n_lines").cast("decimal(20,0)")), 4)
    return g.withColumn("rejection_rate", rate.cast("double"))
