"""Keep one row per key.

Both operators are a ``row_number() == 1`` filter over a key window; Spark
plans it with a partial top-1 per task before the shuffle, so repeated keys
are reduced on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _top1(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first row of each key in ascending ``order_by``."""
    return _top1(df, keys, [F.col(c).asc_nulls_last() for c in order_by])


def dedup_keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The last row of each key in ascending ``order_by``."""
    return _top1(df, keys, [F.col(c).desc_nulls_last() for c in order_by])
