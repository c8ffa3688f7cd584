"""Approximate aggregates: mergeable sketches, one pass, no full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[Column | str], column: str, rsd: float = 0.01, name: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ distinct count of ``column`` per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).alias(name))


def approx_quantiles(
    df: DataFrame,
    by: Sequence[Column | str],
    column: str,
    percents: Sequence[int],
    accuracy: int = 10_000,
    out_type: str | None = None,
) -> DataFrame:
    """Greenwald-Khanna quantile summaries per group; rank error about ``n / accuracy``."""
    qs = [p / 100 for p in percents]
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx(column, qs, accuracy).alias("_q"),
    )
    cols = []
    for i, p in enumerate(percents):
        c = F.col("_q")[i]
        cols.append((c.cast(out_type) if out_type else c).alias(f"p{p}"))
    return g.select(*[c if isinstance(c, Column) else F.col(c) for c in by], "n_values", *cols)
