"""Laws the jobs promise, checked on the sf0.01 feeds."""

import math

import pytest
from pyspark.sql import functions as F

from paysift.plans import checks, gold, history, profile, silver, star
from paysift.sources import feeds


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_layers_balance(spark, root):
    assert checks.layer_conservation_check(spark, root).filter("NOT balanced").count() == 0


def test_gold_revenue_is_silver_revenue(spark, root):
    out = checks.silver_vs_gold_revenue_check(spark, root).collect()
    assert out and all(r["consistent"] for r in out)
    assert all(r["customer_revenue"] is None or r["customer_revenue"] <= r["silver_revenue"] for r in out)


def test_merchant_daily_sums_to_daily(spark, root):
    a = gold.agg_merchant_daily(spark, root).groupBy("event_date", "currency").agg(F.sum("nb_transactions"))
    b = gold.gold_daily_kpis(spark, root).groupBy("event_date", "currency").agg(F.sum("nb_transactions"))
    assert rows(a) == rows(b)


def test_fact_has_silver_rows(spark, root):
    fact = star.fact_transactions(spark, root)
    tx = silver.silver_transactions_df(spark, root)
    assert fact.count() == tx.count() == fact.select("transaction_id").distinct().count()
    clustered = star.write_clustered_fact(spark, root)
    assert rows(clustered) == rows(fact.select(*clustered.columns))


def test_calendar_has_no_gap(spark, root):
    d = star.dim_date(spark, root).orderBy("date").collect()
    assert all((b["date"] - a["date"]).days == 1 for a, b in zip(d, d[1:]))
    assert all(r["day_of_week"] == r["date"].isoweekday() for r in d)


def test_latest_state_equals_current_customers(spark, root):
    a = history.cdc_latest_state(spark, root).drop("last_seq")
    b = history.current_customers(spark, root).drop("current_since")
    assert rows(a) == rows(b)
    assert history.scd2_violations(spark, root).count() == 0


def test_as_of_matches_history(spark, root):
    at = "2024-03-15 00:00:00"
    hist = history.build_customer_history(spark, root).collect()
    import datetime as dt

    t = dt.datetime(2024, 3, 15)
    want = sorted(
        (r["customer_id"], r["start_seq"])
        for r in hist
        if r["valid_from"] <= t and (r["valid_to"] is None or t < r["valid_to"])
    )
    got = sorted((r["customer_id"], r["start_seq"]) for r in history.customers_as_of(spark, root, at).collect())
    assert got == want


def test_approximations_within_bounds(spark, root):
    tx = silver.silver_transactions_df(spark, root)
    exact = {
        (r["event_date"], r["currency"]): r["n"]
        for r in tx.groupBy(F.to_date("event_ts").alias("event_date"), "currency")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    for r in checks.approx_daily_active_customers(spark, root).collect():
        n = exact[(r["event_date"], r["currency"])]
        assert abs(r["approx_customers"] - n) <= max(0.05 * n, 2)
    amounts = {}
    for r in tx.filter("status = 'SUCCESS'").select("currency", "amount").collect():
        amounts.setdefault(r["currency"], []).append(r["amount"])
    for r in checks.approx_amount_quantiles(spark, root).collect():
        vals = sorted(amounts[r["currency"]])
        n = len(vals)
        assert r["n_values"] == n
        for q in (50, 90, 99):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[f"p{q}"]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_expectations_and_masking(spark, root):
    rep = profile.expectation_report(spark, root).collect()
    assert len(rep) == 7 and all(r["n_pass"] + r["n_fail"] == rep[0]["n_pass"] + rep[0]["n_fail"] for r in rep)
    masked = history.mask_customer_pii(spark, root).collect()
    assert all(r["full_name"] is None or r["full_name"].endswith("***") for r in masked)
    assert len(masked) == history.current_customers(spark, root).count()


def test_sender_quality_adds_up(spark, root):
    q = profile.sender_feed_quality(spark, root).agg(F.sum("n_lines"), F.sum("n_rejected")).collect()[0]
    assert q[0] == feeds.payment_lines(spark, root).count()
    assert q[1] == silver.quarantine_df(spark, root).count()


def test_category_daily_sums_to_daily(spark, root):
    a = gold.merchant_category_daily(spark, root).groupBy("event_date", "currency").agg(F.sum("nb_transactions"), F.sum("revenue"))
    b = gold.gold_daily_kpis(spark, root).groupBy("event_date", "currency").agg(F.sum("nb_transactions"), F.sum("revenue"))
    assert rows(a) == rows(b)


def test_support_masking_matches_python(spark, data_dir):
    root = f"{data_dir}/odd"
    plain = {r["customer_id"]: r for r in history.current_customers(spark, root).collect()}
    masked = {r["customer_id"]: r for r in history.mask_customer_pii(spark, root, "support").collect()}
    assert plain.keys() == masked.keys()

    def phone(p):
        if p is None:
            return None
        digits = [i for i, ch in enumerate(p) if ch.isdigit() and ch.isascii()]
        hide = set(digits[:-2])
        return "".join("X" if i in hide else ch for i, ch in enumerate(p))

    for cid, r in plain.items():
        m = masked[cid]
        assert m["full_name"] == (None if r["full_name"] is None else r["full_name"][:1] + "***")
        assert m["phone"] == phone(r["phone"]), (r["phone"], m["phone"])
        assert (m["city"], m["kyc_level"], m["current_since"]) == (r["city"], r["kyc_level"], r["current_since"])
