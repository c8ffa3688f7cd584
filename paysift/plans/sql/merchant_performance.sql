-- Merchant performance with attributes of the latest delivered merchant record (DuckDB).
{payment_fields}
{silver_rows}
, m AS (
    SELECT merchant_id, merchant_name, category, city, onboarded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY landed_at DESC, source_file DESC) AS rn
        FROM merchant_feed) WHERE rn = 1
), agg AS (
    SELECT merchant_id, currency,
{metrics},
           min(event_ts) AS first_transaction_at, max(event_ts) AS last_transaction_at
    FROM silver GROUP BY ALL
)
SELECT agg.*, coalesce(m.merchant_name, 'Marchand inconnu') AS merchant_name, m.category, m.city, m.onboarded_at,
       m.merchant_name IS NOT NULL AS is_known_merchant
FROM agg LEFT JOIN m USING (merchant_id)
