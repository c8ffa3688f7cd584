-- Current customers with payment metrics per currency (DuckDB).
{customer_history_rows}
, cur AS (SELECT * FROM history WHERE end_seq IS NULL),
{payment_fields_tail}
{silver_rows}
, m AS (
    SELECT customer_id, currency,
{metrics},
           min(event_ts) AS first_transaction_at, max(event_ts) AS last_transaction_at
    FROM silver GROUP BY ALL
)
SELECT cur.customer_id, cur.full_name, cur.phone, cur.city, cur.kyc_level, cur.status, cur.created_at,
       m.currency, m.nb_transactions, m.nb_success, m.nb_failed, m.revenue, m.avg_basket, m.failure_rate,
       m.first_transaction_at, m.last_transaction_at
FROM cur LEFT JOIN m USING (customer_id)
