"""Streaming upkeep on small built feeds: rounds, restarts and replayed batches."""

import pytest

import datetime as dt
import json

from paysift.operators.history import scd2_history
from paysift.plans.gold import daily_kpis
from paysift.plans.silver import clean_transactions, tagged_payments
from paysift.sources.feeds import CUSTOMER_CDC_SCHEMA, PAYMENT_LINES_SCHEMA
from paysift.streaming.history import HistoryUpkeep, drop_superseded, read_history

T0 = dt.datetime(2024, 3, 1)


def payment(i, day, late_days=0, amount=10.0, status="SUCCESS"):
    ts = T0 + dt.timedelta(days=day - late_days, minutes=i)
    return json.dumps(
        {"transaction_id": f"t{i}", "customer_id": f"C-{i % 3}", "merchant_id": "M-1", "amount": amount,
         "currency": "EUR", "channel": "APP", "status": status, "event_ts": ts.strftime("%Y-%m-%dT%H:%M:%S.000Z")}
    )


def feed_rows():
    """Made-up payment files with copies, a late payment, a cut line and a reject."""
    rows = []
    for day in range(1, 7):
        f = f"transactions_{day:05d}_x.json"
        landed = T0 + dt.timedelta(days=day, hours=1)
        lines = [payment(day * 100 + k, day) for k in range(5)]
        lines.append(payment(day * 100 + 50, day, late_days=3))           # a late payment
        lines.append(lines[0])                                            # a copy in the same file
        if day > 1:
            lines.append(payment((day - 1) * 100 + 1, day - 1))           # a copy of yesterday's payment
        lines.append(lines[1][: len(lines[1]) // 2])                      # a cut line
        lines.append(payment(day * 100 + 60, day, amount="abc"))          # rejected
        rows += [(f, n + 1, text, landed) for n, text in enumerate(lines)]
    return rows


def land(spark, rows, folder):
    spark.createDataFrame(rows, PAYMENT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_batch_writes_only_its_own_customers(spark, tmp_path):
    def ev(op, seq, customer, city):
        return (op, seq, T0 + dt.timedelta(hours=seq), customer, "N", None, city, "BASIC", "ACTIVE", T0, "f", T0)

    log, hist = str(tmp_path / "log"), str(tmp_path / "hist")
    upkeep = HistoryUpkeep(log, hist, buckets=1)
    batches = [
        [ev("INSERT", 1, "C-1", "a"), ev("INSERT", 2, "C-2", "a"), ev("INSERT", 3, None, "a")],
        [ev("UPDATE", 5, "C-2", "b"), ev("UPDATE", 6, None, "b"), ev("DELETE", 7, "C-3", "b")],
    ]
    expected = sorted(scd2_history(spark.createDataFrame(sum(batches, []), CUSTOMER_CDC_SCHEMA)).collect(), key=str)
    frames = [spark.createDataFrame(b, CUSTOMER_CDC_SCHEMA) for b in batches]
    upkeep(frames[0], 0)
    files = lambda: {(f, f.stat().st_mtime_ns) for f in (tmp_path / "hist").rglob("*.parquet")}
    first = files()
    for _ in range(2):  # the second time is a replay
        upkeep(frames[1], 1)
        assert first <= files()
        written = spark.read.parquet(hist).filter("_batch = 1").select("customer_id").distinct()
        assert {r.customer_id for r in written.collect()} == {"C-2", "C-3", None}
        assert sorted(read_history(spark, hist).collect(), key=str) == expected
    assert [drop_superseded(spark, hist), drop_superseded(spark, hist)] == [1, 0]
    assert sorted(read_history(spark, hist).collect(), key=str) == expected
    assert spark.read.parquet(hist).filter("_version").count() == len(expected)
