"""Payments held for their merchant's record: each is cleared exactly once, also after a repeated batch."""

import datetime as dt
import json

import pytest

from paysift.sources.feeds import MERCHANT_FEED_SCHEMA, PAYMENT_LINES_SCHEMA
from paysift.streaming import holding
from paysift.streaming.holding import HoldingUpkeep, keep_held_payments, read_cleared, read_held

T0 = dt.datetime(2024, 3, 1)


def hour(n):
    return T0 + dt.timedelta(hours=n)


def pay(spark, folder, at, *pairs):
    """Made-up payments (id, merchant) that land at hour ``at``."""
    line = lambda i, m: json.dumps({"transaction_id": i, "customer_id": "C", "merchant_id": m, "amount": 5, "currency": "EUR", "channel": "APP", "status": "SUCCESS", "event_ts": "2024-03-01T00:00:00Z"})
    rows = [(f"f{at}", n, line(i, m), hour(at)) for n, (i, m) in enumerate(pairs)]
    spark.createDataFrame(rows, PAYMENT_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def deliver(spark, folder, at, *merchants):
    rows = [(m, None, "eatery", None, T0, f"m{at}", hour(at)) for m in merchants]
    spark.createDataFrame(rows, MERCHANT_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("fails", [None, "held", "cleared", "deliveries"])
def test_each_payment_is_cleared_once(spark, tmp_path, monkeypatch, fails):
    payments, merchants, store = (str(tmp_path / x) for x in ("payments", "merchants", "store"))
    write, state = holding.write_partitions, {"left": 0}

    def failing(df, dest, by):
        write(df, dest, by)
        if fails and dest.endswith(fails) and state["left"]:
            state["left"] -= 1
            raise OSError("stopped after a write")

    monkeypatch.setattr(holding, "write_partitions", failing)

    def run():
        state["left"] = 1
        for _ in range(3):
            try:
                return keep_held_payments(spark, payments, merchants, store)
            except Exception as e:
                assert "stopped after a write" in str(e)
        raise AssertionError("never finished")

    pay(spark, payments, 2, ("a", "M-known"), ("b", "M-late"), ("c", "M-never"), ("d", "M-lagging"), ("e", ""))
    deliver(spark, merchants, 1, "M-known")
    run()
    assert {r.transaction_id for r in read_cleared(spark, store).collect()} == {"a"}
    pay(spark, payments, 5, ("f", "M-late"), ("b", "M-late"), ("g", "M-soon"))
    deliver(spark, merchants, 7, "M-late", "M-late", "M-soon")
    deliver(spark, merchants, 1, "M-lagging")  # read late, though it landed before the payment
    run()
    pay(spark, payments, 6, ("h", "M-late"))  # lands before the record that was read already
    deliver(spark, merchants, 9, "M-late")  # delivered again
    run()
    run()
    cleared = [(r.transaction_id, r.released_at) for r in read_cleared(spark, store).collect()]
    assert sorted(cleared) == [("a", None), ("b", hour(7)), ("d", None), ("f", hour(7)), ("g", hour(7)), ("h", hour(7))]
    held = {r.transaction_id: (r.held_at, r.released_at) for r in read_held(spark, store).collect()}
    assert held == {"b": (hour(2), hour(7)), "c": (hour(2), None), "e": (hour(2), None), "f": (hour(5), hour(7)), "g": (hour(5), hour(7)), "h": (hour(6), hour(7))}
    assert HoldingUpkeep(store).delivered(spark).count() == 4
