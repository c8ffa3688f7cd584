"""Customer history jobs, all from the customer change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.operators import history as H
from paysift.operators.privacy import mask_pii
from paysift.session import warehouse_dir
from paysift.sources import feeds
from paysift.sources.tables import store_and_reload

AS_OF_DEFAULT = "2024-03-15 00:00:00"
TIMELINE_LENGTH = 50


def customer_history_df(spark: SparkSession, root: str) -> DataFrame:
    return H.scd2_history(feeds.customer_cdc(spark, root))


def build_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history rebuilt from the unordered change feed, stored."""
    dest = f"{warehouse_dir(spark, root)}/silver_customers"
    return store_and_reload(spark, customer_history_df(spark, root), dest)


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every customer who is not deleted."""
    return H.scd2_current(customer_history_df(spark, root))


def cdc_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest state per customer by highest sequence number, without history."""
    return H.cdc_latest_state(feeds.customer_cdc(spark, root))


def cdc_timeline(spark: SparkSession, root: str, n: int = TIMELINE_LENGTH) -> DataFrame:
    """First ``n`` change events by customer and sequence (a top-k, not a full sort)."""
    order = ["customer_id", "seq", "op", "changed_at", "source_file"]
    head = feeds.customer_cdc(spark, root).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "seq",
        "op",
        "changed_at",
        "city",
        "kyc_level",
        "status",
        "source_file",
    )


def scd2_violations(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose history overlaps or has more than one open version."""
    return H.scd2_violations(customer_history_df(spark, root))


def moved_customers(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded move: consecutive versions with different cities."""
    return H.moved_versions(customer_history_df(spark, root), "city")


def cdc_ignored_events(spark: SparkSession, root: str) -> DataFrame:
    """Change events the history ignores, with the reason and their copy count."""
    ann = H.annotate_events(feeds.customer_cdc(spark, root))
    return ann.filter(~F.col("kept")).select(
        "customer_id",
        "seq",
        "op",
        "changed_at",
        "source_file",
        F.col("drop_reason").alias("reason"),
        "n_copies",
    )


def customers_as_of(spark: SparkSession, root: str, at: str = AS_OF_DEFAULT) -> DataFrame:
    """State of every customer at instant ``at``."""
    return H.as_of(customer_history_df(spark, root), at)


def mask_customer_pii(spark: SparkSession, root: str, role: str = "support") -> DataFrame:
    """Current customers with name and phone masked for ``role``."""
    return mask_pii(current_customers(spark, root), role)


def build_open_history(spark: SparkSession, records: DataFrame, dest: str) -> DataFrame:
    """The history of JSON change records under every attribute they carry, stored at ``dest``.

    Broken lines have no fields and are left out. The stored table holds the
    attributes in a map; the result has a column for each.
    """
    history = store_and_reload(spark, H.open_history(records.filter("fields IS NOT NULL")), dest)
    return H.widen_attributes(history).withColumn("created_at", F.col("created_at").try_cast("timestamp"))
