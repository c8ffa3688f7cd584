"""Reconciling the landed lines with what Bronze stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_counts(raw_lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per file on either side: landed lines, stored Bronze rows, and whether they match.

    Two per-file counts (partial aggregates) and a full outer join of those
    small tables; the Bronze side is read as stored.
    """
    a = raw_lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
    b = bronze.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_bronze"))
    j = a.join(b, on="source_file", how="full_outer").fillna(0, ["n_lines", "n_bronze"])
    return j.select("source_file", "n_lines", "n_bronze", (F.col("n_lines") == F.col("n_bronze")).alias("matches"))
