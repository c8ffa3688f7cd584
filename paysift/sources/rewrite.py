"""Replacing parts of a stored table in such a way that an interrupted run can be completed.

Spark replaces a folder by removing and then writing it, and a run that stops in between
leaves neither the old rows nor the new ones. So the new rows are first stored beside the table's
own folders, where readers do not look (``_rewrite``). Once that copy is complete, the
folders are replaced from it; ``finish_rewrites`` does so again after an
interruption. While a rewrite is unfinished the table may lack rows: whoever writes
to it or relies on it calls ``finish_rewrites`` first.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.sources.tables import path_exists, write_partitions

#: Folders that are replaced at the same time.
AT_ONCE = 8


def rewrite_parts(rows: DataFrame, table: str, partition_by: Sequence[str], depth: int) -> None:
    """Replace every folder of the first ``depth`` partition columns that occurs in ``rows`` by these rows."""
    copy = f"{table}/_rewrite/{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(f"{copy}/rows")
    replace_from(rows.sparkSession, copy, table, partition_by, depth)


def replace_from(spark: SparkSession, copy: str, table: str, partition_by: Sequence[str], depth: int) -> None:
    """Replace the folders that a complete copy holds, and note that it is done with."""
    rows = spark.read.parquet(f"{copy}/rows")
    if depth == len(partition_by):
        write_partitions(rows, table, partition_by)
    else:
        path = spark._jvm.org.apache.hadoop.fs.Path
        pattern = path(f"{copy}/rows/" + "/".join(f"{c}=*" for c in partition_by[:depth]))
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = ["/".join(f.getPath().toString().rsplit("/", depth)[1:]) for f in found]

        def replace(folder: str) -> None:
            part = spark.read.parquet(f"{copy}/rows/{folder}")
            files = part.select(F.col("_metadata.file_path")).distinct().count()
            part.repartition(files).write.mode("overwrite").partitionBy(*partition_by[depth:]).parquet(f"{table}/{folder}")

        with ThreadPoolExecutor(AT_ONCE) as pool:
            list(pool.map(replace, folders))
    # The mark counts; the copy's rows are overwritten with none, so that they take no space.
    spark.range(1).write.mode("overwrite").parquet(f"{copy}/done")
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{copy}/rows")


def finish_rewrites(spark: SparkSession, table: str, partition_by: Sequence[str], depth: int) -> int:
    """Complete the rewrites of ``table`` that were interrupted after their copy was complete; returns how many."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    pattern = path(f"{table}/_rewrite/*/rows/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    copies = [f.getPath().getParent().getParent().toString() for f in found]
    left = [c for c in copies if not path_exists(spark, f"{c}/done/_SUCCESS")]
    for copy in left:
        replace_from(spark, copy, table, partition_by, depth)
    return len(left)
