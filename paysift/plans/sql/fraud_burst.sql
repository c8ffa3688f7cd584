-- Payments in a dense run of one customer's payments (DuckDB).
{payment_fields}
{silver_rows}
, t AS (SELECT *, epoch_us(event_ts) AS us FROM silver),
n AS (SELECT *, count(*) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN CURRENT ROW AND 120000000 FOLLOWING) AS fwd FROM t),
b AS (SELECT *, max(fwd) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 120000000 PRECEDING AND CURRENT ROW) AS burst_size FROM n)
SELECT transaction_id, 'burst' AS rule, customer_id, merchant_id, event_ts, amount, currency, CAST(burst_size AS BIGINT) AS burst_size
FROM b WHERE burst_size >= 10
