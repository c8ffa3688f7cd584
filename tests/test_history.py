"""Customer history from small change logs, including stale, late and repeated events."""

import datetime as dt

import pytest

from paysift.operators import history as H
from paysift.sources.feeds import CUSTOMER_CDC_SCHEMA

T0 = dt.datetime(2024, 3, 1)


def events(spark, spec):
    """spec: list of (op, seq, attr letter or None); changed_at grows with seq."""
    rows = []
    for i, (op, seq, attr) in enumerate(spec):
        city = None if attr is None else f"city-{attr}"
        rows.append(
            (op, seq, T0 + dt.timedelta(hours=seq), "C-1", "Name", "+000", city, "BASIC",
             "CLOSED" if op == "DELETE" else "ACTIVE", T0, f"f{i:03d}.json", T0 + dt.timedelta(days=i))
        )
    return spark.createDataFrame(rows, CUSTOMER_CDC_SCHEMA)


def versions(spark, spec):
    h = H.scd2_history(events(spark, spec)).orderBy("start_seq").collect()
    return [(r["city"][-1] if r["city"] else None, r["start_seq"], r["end_seq"]) for r in h]


@pytest.mark.parametrize(
    "spec,expected",
    [
        ([("INSERT", 30, "a"), ("UPDATE", 536, "b"), ("UPDATE", 619, "c")], [("a", 30, 536), ("b", 536, 619), ("c", 619, None)]),
        ([("INSERT", 1, "a"), ("UPDATE", 9, "b"), ("UPDATE", 8, "a")], [("a", 1, 9), ("b", 9, None)]),
        ([("INSERT", 1, "a"), ("UPDATE", 2, "b"), ("UPDATE", 1, "a")], [("a", 1, 2), ("b", 2, None)]),
        ([("INSERT", 1, "a"), ("DELETE", 5, "a")], [("a", 1, 5)]),
        ([("INSERT", 1, "a"), ("UPDATE", 9, "c"), ("UPDATE", 5, "b")], [("a", 1, 5), ("b", 5, 9), ("c", 9, None)]),
        ([("INSERT", 1, "a"), ("DELETE", 5, "a"), ("INSERT", 7, "a")], [("a", 1, 5), ("a", 7, None)]),
        ([("DELETE", 5, "a")], []),
        ([("INSERT", 1, "a"), ("DELETE", 5, "a"), ("DELETE", 6, "a")], [("a", 1, 5)]),
        ([("INSERT", 1, "a"), ("INSERT", 1, "a"), ("UPDATE", 3, "a")], [("a", 1, None)]),
    ],
)
def test_versions(spark, spec, expected):
    assert versions(spark, spec) == expected


def test_arrival_order_and_copies_do_not_matter(spark):
    spec = [("INSERT", 1, "a"), ("UPDATE", 9, "c"), ("UPDATE", 5, "b"), ("UPDATE", 4, "a"), ("DELETE", 12, "c")]
    base = versions(spark, spec)
    assert versions(spark, list(reversed(spec))) == base
    df = events(spark, spec)
    doubled = H.scd2_history(df.unionByName(df)).orderBy("start_seq").collect()
    assert [(r["start_seq"], r["end_seq"]) for r in doubled] == [(s, e) for _, s, e in base]


def test_time_bounds_are_monotonic(spark):
    rows = [
        ("INSERT", 1, T0 + dt.timedelta(hours=5), "C-1", "N", None, "x", "BASIC", "ACTIVE", T0, "a", T0),
        ("UPDATE", 2, T0 + dt.timedelta(hours=3), "C-1", "N", None, "y", "BASIC", "ACTIVE", T0, "b", T0),
        ("UPDATE", 3, T0 + dt.timedelta(hours=9), "C-1", "N", None, "z", "BASIC", "ACTIVE", T0, "c", T0),
    ]
    h = H.scd2_history(spark.createDataFrame(rows, CUSTOMER_CDC_SCHEMA)).orderBy("start_seq").collect()
    assert [r["valid_from"].hour for r in h] == [5, 5, 9]
    assert [r["valid_to"].hour if r["valid_to"] else None for r in h] == [5, 9, None]


def test_ignored_events_and_latest_state(spark):
    spec = [("INSERT", 1, "a"), ("UPDATE", 9, "b"), ("UPDATE", 8, "a"), ("DELETE", 12, "b"), ("DELETE", 13, "b")]
    df = events(spark, spec)
    ann = H.annotate_events(df).filter("NOT kept").orderBy("seq").collect()
    assert [(r["seq"], r["drop_reason"]) for r in ann] == [(8, "no_change"), (13, "repeated_delete")]
    assert H.cdc_latest_state(df).count() == 0
    assert H.scd2_violations(H.scd2_history(df)).count() == 0


def test_moves(spark):
    spec = [("INSERT", 1, "a"), ("UPDATE", 2, "b"), ("UPDATE", 3, "b"), ("DELETE", 4, "b"), ("INSERT", 6, "c")]
    moves = H.moved_versions(H.scd2_history(events(spark, spec))).orderBy("moved_seq").collect()
    assert [(r["from_city"], r["to_city"], r["moved_seq"]) for r in moves] == [("city-a", "city-b", 2), ("city-b", "city-c", 6)]


def test_violations_count_overlaps_and_open_versions(spark):
    bad = spark.createDataFrame(
        [("C-1", 1, 5), ("C-1", 3, None), ("C-1", 6, None), ("C-2", 1, None), ("C-3", 4, None), ("C-3", 4, 4)],
        "customer_id string, start_seq bigint, end_seq bigint",
    )
    assert [tuple(r) for r in H.scd2_violations(bad).collect()] == [("C-1", 2, 2)]
