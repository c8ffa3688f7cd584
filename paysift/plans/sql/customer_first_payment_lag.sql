-- Hours from account creation to the first successful payment per customer (DuckDB).
{customer_history_rows}
,
{payment_fields_tail}
{silver_rows}
SELECT v.customer_id, v.created_at, p.first_payment_at,
       (epoch_us(p.first_payment_at) - epoch_us(v.created_at)) / 3600000000.0 AS lag_hours
FROM versions v
LEFT JOIN (SELECT customer_id, min(event_ts) AS first_payment_at FROM silver WHERE status = 'SUCCESS' GROUP BY customer_id) p
  USING (customer_id)
WHERE v.is_first
