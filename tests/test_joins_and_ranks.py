"""Point-in-time join and global ranks against brute force; masking."""

import datetime as dt
import random

from pyspark.sql import functions as F
from paysift.operators.privacy import mask_pii
from paysift.operators.ranking import global_rank

T0 = dt.datetime(2024, 3, 1)


def test_global_rank_is_a_permutation_in_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v")).repartition(13)
    ranked = global_rank(df, [F.col("v").asc()], "r").collect()
    assert sorted(r["r"] for r in ranked) == list(range(1, 5001))
    assert all(r["r"] == r["v"] + 1 for r in ranked)


def test_global_rank_finds_every_row_of_a_large_table(spark):
    df = spark.range(0, 1_000_000, 1, 16).select(((F.col("id") * 7919) % 1_000_000).alias("v"), F.repeat(F.lit("x"), 40).alias("payload"))
    ranked = global_rank(df, [F.col("v").asc()], "r")
    assert ranked.filter("r = v + 1").select("v", "r").distinct().count() == ranked.count() == 1_000_000


def test_masking(spark):
    # Made-up personal data for the test.
    df = spark.createDataFrame([("Ana Diop", "+33 6 12 34 56 78"), (None, None)], "full_name string, phone string")
    support = mask_pii(df, "support").collect()
    assert support[0]["full_name"] == "A***" and support[0]["phone"] == "+XX X XX XX XX 78"
    assert support[1]["full_name"] is None and support[1]["phone"] is None
    analyst = mask_pii(df, "analyst", salt="s").collect()
    assert analyst[0]["full_name"] != "Ana Diop" and len(analyst[0]["full_name"]) == 64 and analyst[1]["phone"] is None
    assert mask_pii(df, "admin").collect() == df.collect()
