"""Star schema jobs: dimensions, the fact table and its clustered layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators import history as H
from paysift.operators import star as ST
from paysift.plans import silver as S
from paysift.session import warehouse_dir
from paysift.sources import feeds
from paysift.sources.tables import file_layout, materialize, store_and_reload, write_interleaved, write_table


def _history(spark: SparkSession, root: str) -> DataFrame:
    return H.scd2_history(feeds.customer_cdc(spark, root))


def _merchants_dim(spark: SparkSession, root: str) -> DataFrame:
    return ST.dim_merchant(S.silver_merchants_df(feeds.merchant_feed(spark, root)))


def fact_df(spark: SparkSession, root: str) -> DataFrame:
    """The fact table; Silver is stored first because the point-in-time join reads it twice."""
    silver = materialize(S.silver_transactions_df(spark, root), "silver")
    return ST.fact_transactions(silver, _history(spark, root), _merchants_dim(spark, root))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    dest = f"{warehouse_dir(spark, root)}/dim_customer"
    return store_and_reload(spark, ST.dim_customer(_history(spark, root)), dest)


def dim_merchant(spark: SparkSession, root: str) -> DataFrame:
    dest = f"{warehouse_dir(spark, root)}/dim_merchant"
    return store_and_reload(spark, _merchants_dim(spark, root), dest)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    dest = f"{warehouse_dir(spark, root)}/dim_date"
    return store_and_reload(spark, ST.dim_date(S.silver_transactions_df(spark, root)), dest)


def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Payment fact, stored partitioned by ``date_key``."""
    dest = f"{warehouse_dir(spark, root)}/fact_transactions"
    return store_and_reload(spark, fact_df(spark, root), dest, partition_by=["date_key"])


def write_clustered_fact(spark: SparkSession, root: str, rows_per_file: int = 250_000) -> DataFrame:
    """Fact table in which one day or one merchant lies in few files; the per-file key ranges are stored beside it."""
    wh = warehouse_dir(spark, root)
    dest = f"{wh}/fact_transactions_clustered"
    fact = materialize(fact_df(spark, root), "fact")
    write_interleaved(fact, dest, ["date_key", "merchant_key"], rows_per_file)
    write_table(file_layout(spark, dest, ["date_key", "merchant_key"]), f"{wh}/fact_transactions_clustered_layout")
    return spark.read.parquet(dest).select(*ST.FACT_COLUMNS)
