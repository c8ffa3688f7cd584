"""Running totals within keys of any size.

A window over a key holds all its rows in one task, which a merchant with a tenth
of all payments would fill. Here the rows are sorted over all tasks into ranges of
similar size, so a large key covers many ranges. Each range counts and sums on its
own; then the totals of a key's earlier ranges, one row a range, are carried forward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import shared_dir


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, position: str = "position", total: str = "running_total"
) -> DataFrame:
    """Add each row's place within its key (from 1) and the sum of ``value`` up to and including it.

    Rows of a key are taken in ascending ``order_by``, which should name each row
    apart. NULL is a key value like any other.
    """
    # Sampling may draw other boundaries each time, so the ranges are stored before both uses.
    shared_dir(df.sparkSession)
    ranges = df.repartitionByRange(*keys, *order_by).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range", *keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranges.withColumn("_place", F.count(F.lit(1)).over(within)).withColumn("_sum", F.sum(value).over(within))

    sums = ranges.groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_total"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        F.col("_range").alias("_of"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.sum("_n").over(before).alias("_before"), F.sum("_total").over(before).alias("_carry")
    ).filter("_before IS NOT NULL")
    same = F.col("_range") == F.col("_of")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    amount_type = local.schema["_sum"].dataType
    added = F.when(F.col("_carry").isNull(), F.col("_sum")).otherwise(F.coalesce("_sum", F.lit(0)) + F.col("_carry"))
    return local.join(carried, same, "left").select(
        *df.columns, (F.col("_place") + F.coalesce("_before", F.lit(0))).alias(position), added.cast(amount_type).alias(total)
    )
