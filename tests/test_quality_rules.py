"""Quality rules on one base payment line with single changes."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from paysift.plans.silver import clean_transactions, tagged_payments
from paysift.sources.feeds import PAYMENT_LINES_SCHEMA

LANDED = dt.datetime(2024, 3, 10, 12, 0, 0)

# A made-up payment, the base of every case below.
BASE = {
    "transaction_id": "t-1",
    "customer_id": "C-000000001",
    "merchant_id": "M-0000001",
    "amount": 12.50,
    "currency": "EUR",
    "channel": "APP",
    "status": "SUCCESS",
    "event_ts": "2024-03-10T10:00:00.000Z",
}


def line(**changes):
    rec = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            rec.pop(k)
        else:
            rec[k] = v
    return json.dumps(rec)


def tag(spark, raw_lines):
    rows = [("f.json", i + 1, text, LANDED) for i, text in enumerate(raw_lines)]
    return tagged_payments(spark.createDataFrame(rows, PAYMENT_LINES_SCHEMA))


def reasons(spark, text):
    return tag(spark, [text]).collect()[0]["rejection_reasons"]


def test_valid_row_has_empty_list_not_null(spark):
    assert reasons(spark, line()) == []


@pytest.mark.parametrize("amount", ["12,50", 12.5, "12.50", "1,234", "0.005", "1e3"])
def test_repairable_amounts(spark, amount):
    assert reasons(spark, line(amount=amount)) == []


@pytest.mark.parametrize("amount", [-5, 0, None, "abc", "1,234.50", "0.004", "10000000000", "NaN", "", ...])
def test_invalid_amounts(spark, amount):
    assert reasons(spark, line(amount=amount)) == ["amount_invalide"]


def test_amount_values(spark):
    df = tag(spark, [line(amount="12,50"), line(transaction_id="t-2", amount="0.005"), line(transaction_id="t-3", amount="1e3")])
    got = {r["transaction_id"]: r["amount"] for r in clean_transactions(df).collect()}
    assert got == {"t-1": Decimal("12.50"), "t-2": Decimal("0.01"), "t-3": Decimal("1000.00")}


def test_null_keys(spark):
    assert reasons(spark, line(customer_id=None)) == ["customer_id_null"]
    assert reasons(spark, line(merchant_id=None)) == ["merchant_id_null"]
    assert reasons(spark, line(merchant_id="")) == []


def test_malformed_row_has_one_reason(spark):
    # Deliberately broken lines, made up for the test.
    empty = json.dumps({k: None for k in BASE})
    assert reasons(spark, empty) == ["ligne_json_illisible"]
    assert reasons(spark, line()[: len(line()) // 2]) == ["ligne_json_illisible"]
    assert reasons(spark, "[1, 2]") == ["ligne_json_illisible"]
    assert reasons(spark, line() + " trailing") == ["ligne_json_illisible"]


@pytest.mark.parametrize(
    "ts,expected",
    [
        ("not a date", ["event_ts_invalide"]),
        ("", ["event_ts_invalide"]),
        ("2026", ["event_ts_invalide"]),
        ("10:00:00", ["event_ts_invalide"]),
        ("2024-03-12T12:00:00Z", ["event_ts_futur"]),
        ("2024-03-10T15:00:00Z", []),
        ("2024-03-11T12:00:00Z", []),
        ("2024-03-11T12:00:00.001Z", ["event_ts_futur"]),
        ("2024-03-10", []),
        ("2024-03-10 10:00", []),
        ("2024-03-11T13:30:00+02:00", []),
        ("2099-01-01T00:00:00.000Z", ["event_ts_futur"]),
    ],
)
def test_event_times(spark, ts, expected):
    assert reasons(spark, line(event_ts=ts)) == expected


@pytest.mark.parametrize("status", ["SUCCESS", "FAILED", "PENDING"])
def test_valid_statuses(spark, status):
    assert reasons(spark, line(status=status)) == []


@pytest.mark.parametrize("status", ["success", "REFUNDED", None, " FAILED"])
def test_invalid_statuses(spark, status):
    assert reasons(spark, line(status=status)) == ["status_invalide"]


def test_several_reasons_in_rule_order(spark):
    assert reasons(spark, line(customer_id=None, amount=-1, status="x")) == [
        "customer_id_null",
        "amount_invalide",
        "status_invalide",
    ]


def test_rejected_copy_does_not_hide_valid_one(spark):
    bad = line(amount="abc")
    good = line()
    df = tag(spark, [bad, good])
    kept = clean_transactions(df).collect()
    assert len(kept) == 1 and kept[0]["amount"] == Decimal("12.50")


def test_field_text_and_extras(spark):
    from paysift.operators.bronze import parse_with_rescue

    # Made-up payment record and a deliberately broken line.
    text = json.dumps({**BASE, "device_os": "ios", "memo": "é ok", "nested": {"a": [1]}, "flag": True})
    rows = [("f.json", 1, text, LANDED), ("f.json", 2, "{broken", LANDED)]
    bronze = parse_with_rescue(spark.createDataFrame(rows, PAYMENT_LINES_SCHEMA)).orderBy("line_no").collect()
    ok, broken = bronze
    assert ok["amount"] in ("12.5", "12.50") and ok["device_os"] == "ios" and not ok["is_corrupt"]
    assert ok["extra_fields"] == {"memo": "é ok", "nested": '{"a":[1]}', "flag": "true"}
    assert broken["is_corrupt"] and broken["extra_fields"] == {} and broken["transaction_id"] is None
    assert broken["raw_line"] == "{broken"
