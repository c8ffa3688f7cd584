-- Daily metrics per customer city at payment time and currency (DuckDB).
{customer_history_rows}
,
{payment_fields_tail}
{silver_rows}
, v AS (
    SELECT s.*, h.city FROM silver s
    LEFT JOIN versions h
      ON h.customer_id = s.customer_id
     AND (h.is_first OR h.valid_from <= s.event_ts)
     AND (h.valid_to IS NULL OR s.event_ts < h.valid_to)
)
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, city, currency,
{metrics}
FROM v GROUP BY ALL
