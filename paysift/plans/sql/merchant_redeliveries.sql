-- Merchants delivered more than once (DuckDB).
SELECT merchant_id, CAST(count(*) AS BIGINT) AS n_deliveries,
       CAST(count(DISTINCT (merchant_name, category, city, onboarded_at)) AS BIGINT) AS n_versions,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT (merchant_name, category, city, onboarded_at)) > 1 AS changed,
       count(DISTINCT row(merchant_name)) > 1 AS name_changed
FROM merchant_feed GROUP BY merchant_id HAVING count(*) >= 2
