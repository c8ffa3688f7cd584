-- Shared suffix: Silver payments as a CTE named silver (DuckDB).
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, source_file, line_no) AS rn
    FROM tagged WHERE len(rejection_reasons) = 0
), silver AS (
    SELECT transaction_id, customer_id, merchant_id, amount_clean AS amount, currency, channel, status,
           event_ts_clean AS event_ts, device_os, source_file, ingested_at
    FROM ranked WHERE rn = 1
)
