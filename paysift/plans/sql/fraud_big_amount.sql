-- Clean payments of at least 2000 (DuckDB).
{payment_fields}
{silver_rows}
SELECT transaction_id, 'big_amount' AS rule, customer_id, merchant_id, event_ts, amount, currency
FROM silver WHERE amount >= 2000
