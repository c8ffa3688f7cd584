-- Alerts of the burst and big-amount rules (DuckDB).
{payment_fields}
{silver_rows}
, t AS (SELECT *, epoch_us(event_ts) AS us FROM silver),
n AS (SELECT *, count(*) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN CURRENT ROW AND 120000000 FOLLOWING) AS fwd FROM t),
b AS (SELECT *, max(fwd) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 120000000 PRECEDING AND CURRENT ROW) AS burst_size FROM n)
SELECT transaction_id, 'burst' AS rule, customer_id, merchant_id, event_ts, CAST(timezone('UTC', event_ts) AS DATE) AS event_date, amount, currency
FROM b WHERE burst_size >= 10
UNION ALL
SELECT transaction_id, 'big_amount', customer_id, merchant_id, event_ts, CAST(timezone('UTC', event_ts) AS DATE), amount, currency
FROM silver WHERE amount >= 2000
