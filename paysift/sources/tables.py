"""Writing derived tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.running import running_totals


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table read with its declared schema; empty when nothing was written yet.

    Jobs that append per batch may have written no data file yet, which a
    schema-less read cannot open.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, dest: str, partition_by: Sequence[str] | None = None) -> None:
    """Store a derived table; a rerun replaces it as a whole."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(dest)


def write_partitions(df: DataFrame, dest: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions keep their files."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(dest)
    )


def store_and_reload(spark: SparkSession, df: DataFrame, dest: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` and return the stored table, with the columns in ``df``'s order.

    Reading back cuts the lineage, so later steps start from the stored files.
    """
    write_table(df, dest, partition_by)
    return spark.read.parquet(dest).select(*df.columns)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and return it read back.

    Used where one intermediate feeds several branches of a job: every branch
    then scans the stored columns it needs instead of recomputing the input.
    The folder is new for each call (``spark.checkpoint.dir`` based), so
    concurrent jobs never share it, and the stored files survive executor loss.
    """
    from paysift.session import run_dir

    spark = df.sparkSession
    dest = run_dir(spark, label)
    df.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest).select(*df.columns)


def write_clustered(
    df: DataFrame,
    dest: str,
    columns: Sequence[str],
    partition_by: Sequence[str] | None = None,
    rows_per_file: int = 1_000_000,
    n_rows: int | None = None,
) -> None:
    """Lay a table out so that selective reads on ``columns`` skip most files.

    ``df`` should be a stored table (its count is then read from file
    footers); pass ``n_rows`` when it is known. Rows are range-partitioned on ``columns`` (sampled boundaries, so each task
    gets a similar share even for skewed keys) and sorted inside each file;
    every file then covers a narrow, non-overlapping key range, which the
    Parquet footer statistics expose to filter pushdown.
    """
    if n_rows is None:
        n_rows = df.count()
    n_files = max(1, -(-n_rows // rows_per_file))
    laid_out = df.repartitionByRange(n_files, *[F.col(c) for c in columns]).sortWithinPartitions(*columns)
    writer = laid_out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(dest)


def equal_ranges(df: DataFrame, column: str, n_ranges: int, n_rows: int) -> DataFrame:
    """Each value of ``column`` with the number of its range, when the sorted rows are cut into ``n_ranges`` of equal size."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).withColumn("_all", F.lit(0))
    placed = running_totals(counts, ["_all"], [column], "_n", total="_upto")
    return placed.select(F.col(column).alias("_value"), F.floor((F.col("_upto") - F.col("_n")) * n_ranges / n_rows).alias("_number"))


def write_interleaved(df: DataFrame, dest: str, columns: Sequence[str], rows_per_file: int = 1_000_000) -> None:
    """Lay a table out so that a filter on any one of ``columns`` skips most files.

    Sorting serves its first column alone. Here each column is cut into ranges of equal
    size, and files follow a curve that takes the bits of the range numbers in turn
    (Z-order): of ``n`` files a value of one of two columns lies in about ``sqrt(n)``.
    ``df`` should be a stored table, as it is read several times.
    """
    n_rows = max(1, df.count())
    n_files = -(-n_rows // rows_per_file)
    bits = (n_files - 1).bit_length() // len(columns) + 1
    laid_out, curve = df, F.lit(0).cast("long")
    for i, c in enumerate(columns):
        ranges = equal_ranges(df, c, 1 << bits, n_rows).select(F.col("_value").alias(f"_value{i}"), F.col("_number").alias(f"_number{i}"))
        laid_out = laid_out.join(ranges, F.col(c).eqNullSafe(F.col(f"_value{i}")))
        for bit in range(bits):
            curve = curve + F.shiftleft(F.shiftright(f"_number{i}", bit).bitwiseAND(1), bit * len(columns) + i)
    placed = laid_out.select(*df.columns, curve.alias("_curve")).repartitionByRange(n_files, "_curve", *columns)
    placed.sortWithinPartitions(*columns).drop("_curve").write.mode("overwrite").parquet(dest)


def file_layout(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Per stored file: its row count and the minimum and maximum of ``columns``."""
    stored = spark.read.parquet(path)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return stored.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(*aggs)
