-- Every successful payment with its place and running total in its merchant's statement (DuckDB).
{payment_fields}
{silver_rows}
SELECT merchant_id, currency,
       row_number() OVER statement AS position,
       transaction_id, event_ts, amount,
       CAST(sum(amount) OVER (statement ROWS UNBOUNDED PRECEDING) AS DECIMAL(22, 2)) AS running_total
FROM silver
WHERE status = 'SUCCESS'
WINDOW statement AS (PARTITION BY merchant_id, currency ORDER BY event_ts, transaction_id)
