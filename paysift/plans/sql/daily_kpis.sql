-- Daily KPIs per event day, channel and currency (DuckDB).
{payment_fields}
{silver_rows}
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, channel, currency,
{metrics}
FROM silver
GROUP BY ALL
