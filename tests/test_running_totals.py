"""Running totals and retention on small built rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from paysift.operators.running import running_totals
from paysift.plans.gold import weekly_retention


def test_a_large_key_is_spread_and_stays_exact(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["M-1", "M-1", "M-1", "M-2", "", None]), rng.choice(["EUR", None]), rng.randint(0, 300), f"t{i}", None if i % 50 == 0 else Decimal(rng.randint(1, 999)) / 100) for i in range(2000)]
    df = spark.createDataFrame(rows, "m string, c string, ts int, id string, amount decimal(12,2)")
    # Without merging small ranges, the largest key covers several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = running_totals(df.repartition(3), ["m", "c"], ["ts", "id"], "amount").collect()
        ranges = df.repartitionByRange("m", "c", "ts", "id").filter("m = 'M-1' AND c = 'EUR'").selectExpr("spark_partition_id()").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ranges > 1
    expected, seen = {}, defaultdict(lambda: [0, None])
    for m, c, ts, i, amount in sorted(rows, key=lambda r: (r[2], r[3])):
        so_far = seen[m, c]
        so_far[0] += 1
        so_far[1] = so_far[1] if amount is None else (so_far[1] or 0) + amount
        expected[i] = tuple(so_far)
    assert {r.id: (r.position, r.running_total) for r in found} == expected


def test_late_payments_move_cohorts(spark):
    day = lambda n: dt.datetime(2024, 3, 4) + dt.timedelta(days=n)  # a Monday
    rows = [("a", day(0), "SUCCESS"), ("a", day(6), "SUCCESS"), ("a", day(14), "SUCCESS"), ("b", day(1), "SUCCESS"), ("c", day(7), "SUCCESS"), ("c", day(0), "FAILED")]
    schema = "customer_id string, event_ts timestamp, status string"
    found = lambda extra=(): sorted(tuple(r) for r in weekly_retention(spark.createDataFrame([*rows, *extra], schema)).collect())
    first, second = day(0).date(), day(7).date()
    assert found() == [(first, 0, 2, 2, 1.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0)]
    assert found([("c", day(2), "SUCCESS")]) == [(first, 0, 3, 3, 1.0), (first, 1, 3, 1, 1 / 3), (first, 2, 3, 1, 1 / 3)]
