"""The landed feeds.

A feed root is a folder holding one Parquet table per feed:

* ``payment_lines`` - one row per line of a payment file
  (``source_file, line_no, line, landed_at``);
* ``customer_cdc``  - one row per customer change event, full row image;
* ``merchant_feed`` - one row per merchant record delivered;
* ``fraud_truth``   - injected fraud labels, read only for evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.session import ensure_utc

PAYMENT_LINES = "payment_lines"
CUSTOMER_CDC = "customer_cdc"
MERCHANT_FEED = "merchant_feed"
FRAUD_TRUTH = "fraud_truth"

PAYMENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

CUSTOMER_CDC_SCHEMA = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("kyc_level", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

MERCHANT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("onboarded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

FRAUD_TRUTH_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)

SCHEMAS = {
    PAYMENT_LINES: PAYMENT_LINES_SCHEMA,
    CUSTOMER_CDC: CUSTOMER_CDC_SCHEMA,
    MERCHANT_FEED: MERCHANT_FEED_SCHEMA,
    FRAUD_TRUTH: FRAUD_TRUTH_SCHEMA,
}


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed with its declared column types (a cast, never inference)."""
    ensure_utc(spark)
    schema = SCHEMAS[name]
    df = spark.read.parquet(feed_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def payment_lines(spark: SparkSession, root: str) -> DataFrame:
    """The payment lines; ``spark.sql.files.maxPartitionBytes`` sets how finely they are split for parsing."""
    return read_feed(spark, root, PAYMENT_LINES)


def customer_cdc(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, CUSTOMER_CDC)


def merchant_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, MERCHANT_FEED)


def fraud_truth(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, FRAUD_TRUTH)


def read_json_feed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch scan of a JSON Lines folder; broken lines are kept in ``_corrupt_record``.

    Without a schema Spark infers one (an extra pass over the files); give the
    schema for production reads.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
    if schema is not None:
        if "_corrupt_record" not in schema.fieldNames():
            schema = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
        reader = reader.schema(schema)
    return reader.json(path)


def with_lineage(df: DataFrame, ingested_at=None) -> DataFrame:
    """Add the base name of the source file and the ingestion time."""
    ts = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return df.withColumn("_source_file", F.col("_metadata.file_name")).withColumn("_ingested_at", ts)
