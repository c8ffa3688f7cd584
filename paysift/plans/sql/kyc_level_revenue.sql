-- Metrics per KYC level at payment time and currency (DuckDB).
{customer_history_rows}
,
{payment_fields_tail}
{silver_rows}
, v AS (
    SELECT s.*, h.kyc_level FROM silver s
    LEFT JOIN versions h
      ON h.customer_id = s.customer_id
     AND (h.is_first OR h.valid_from <= s.event_ts)
     AND (h.valid_to IS NULL OR s.event_ts < h.valid_to)
)
SELECT kyc_level, currency,
{metrics},
       CAST(count(DISTINCT customer_id) AS BIGINT) AS n_customers
FROM v GROUP BY ALL
