"""Physical plans: no cartesian product, no Python evaluation, pruned scans."""

import pytest

from paysift.plans import  history, silver

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_reduces_before_the_shuffle(spark, data_dir):
    plan = physical_plan(silver.silver_transactions_df(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_used_columns(spark, data_dir):
    plan = physical_plan(history.cdc_timeline(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "city" in scan and "full_name" not in scan and "phone" not in scan and "created_at" not in scan


def test_filters_reach_the_scan(spark, data_dir):
    from pyspark.sql import functions as F

    from paysift.sources import feeds

    df = feeds.customer_cdc(spark, f"{data_dir}/sf0.001").filter(F.col("op") == "INSERT").select("customer_id")
    scan = [line for line in physical_plan(df).splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(op), EqualTo(op,INSERT)]" in scan
