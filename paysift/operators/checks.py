"""Invariant checks over stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their row counts (NULL keys form one group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail loudly when ``keys`` repeat; only the number of repeated keys reaches the driver."""
    n = duplicate_keys(df, keys).count()
    if n:
        raise ValueError(f"{what}: {n} keys of {list(keys)} occur more than once")
