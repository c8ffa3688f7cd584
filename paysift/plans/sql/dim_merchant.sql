-- Merchant dimension: latest delivered records plus the unknown member (DuckDB).
SELECT merchant_id, merchant_name, category, city, onboarded_at, false AS is_unknown_member FROM (
    SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM merchant_feed) WHERE rn = 1
UNION ALL
SELECT '#UNKNOWN', 'Marchand inconnu', NULL, NULL, NULL, true
