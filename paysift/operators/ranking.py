"""Exact global ranks without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single
task. Here rows are range-partitioned by the sort key (sampled boundaries),
numbered inside each range, and shifted by the sizes of the ranges before it;
only one count per range is combined, in a table as small as the number of
ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import shared_dir


def global_rank(df: DataFrame, order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order (ties broken arbitrarily)."""
    # Sampling may draw other boundaries each time, so the ranges are stored before both uses.
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_by)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    ranked = local.join(F.broadcast(offsets), on="_part", how="inner")
    return ranked.withColumn(name, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")
