-- Merchant ids of readable lines missing from the merchant feed (DuckDB).
{payment_fields}
SELECT merchant_id, CAST(count(*) AS BIGINT) AS n_lines FROM tagged
WHERE is_obj AND (merchant_id IS NULL OR merchant_id NOT IN (SELECT merchant_id FROM merchant_feed WHERE merchant_id IS NOT NULL))
GROUP BY ALL
