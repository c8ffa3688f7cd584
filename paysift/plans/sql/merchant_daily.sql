-- Metrics per merchant, event day and currency (DuckDB).
{payment_fields}
{silver_rows}
SELECT merchant_id, CAST(timezone('UTC', event_ts) AS DATE) AS event_date, currency,
{metrics}
FROM silver
GROUP BY ALL
