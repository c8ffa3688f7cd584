"""DuckDB SQL stating what some jobs return, over views named after the feeds.

The library never runs these; tests compare each job with its statement.
Files may start with ``{payment_fields}``, the shared parsing prefix.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Job name -> SQL file that states its result.
STATEMENTS = {
    "build_payment_quarantine": "payment_quarantine.sql",
    "gold_daily_kpis": "daily_kpis.sql",
    "agg_merchant_daily": "merchant_daily.sql",
    "gold_merchant_performance": "merchant_performance.sql",
    "status_value_counts": "status_value_counts.sql",
    "duplicate_transaction_ids": "duplicate_transaction_ids.sql",
    "corrupt_lines": "corrupt_lines.sql",
    "amount_format_issues": "amount_format_issues.sql",
    "future_events": "future_events.sql",
    "unknown_merchants": "unknown_merchants.sql",
    "unknown_customers": "unknown_customers.sql",
    "rejection_reason_counts": "rejection_reason_counts.sql",
    "merchant_redeliveries": "merchant_redeliveries.sql",
    "late_payment_days": "late_payment_days.sql",
    "top_merchants_by_revenue": "top_merchants_by_revenue.sql",
    "amount_distribution": "amount_distribution.sql",
    "cdc_timeline": "cdc_timeline.sql",
    "build_customer_history": "customer_history.sql",
    "current_customers": "current_customers.sql",
    "gold_customer_360": "customer_360.sql",
    "point_in_time_customer": "point_in_time_customer.sql",
    "cdc_latest_state": "cdc_latest_state.sql",
    "moved_customers": "moved_customers.sql",
    "customers_as_of": "customers_as_of.sql",
    "dim_customer": "dim_customer.sql",
    "dim_merchant": "dim_merchant.sql",
    "dim_date": "dim_date.sql",
    "fact_transactions": "fact_transactions.sql",
    "kyc_level_revenue": "kyc_level_revenue.sql",
    "city_daily_kpis": "city_daily_kpis.sql",
    "expectation_report": "expectation_report.sql",
    "strict_reference_check": "strict_reference_check.sql",
    "column_appearance": "column_appearance.sql",
    "layer_conservation_check": "layer_conservation_check.sql",
    "cdc_ignored_events": "cdc_ignored_events.sql",
    "scd2_violations": "scd2_violations.sql",
    "customer_first_payment_lag": "customer_first_payment_lag.sql",
    "merchant_statements": "merchant_statements.sql",
    "weekly_customer_retention": "weekly_customer_retention.sql",
}

# Shared fragments substituted into the statements.
FRAGMENTS = ("payment_fields_tail", "payment_fields", "silver_rows", "metrics", "customer_history_rows")


def statement(file_name: str) -> str:
    text = (_HERE / file_name).read_text()
    for frag in FRAGMENTS:
        text = text.replace("{" + frag + "}", (_HERE / f"{frag}.sql").read_text())
    return text


def reference_sql() -> dict[str, str]:
    return {name: statement(f) for name, f in STATEMENTS.items()}
