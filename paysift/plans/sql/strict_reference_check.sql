-- Quarantine reasons plus the unknown-merchant rule (DuckDB).
{payment_fields}
, strict AS (
    SELECT source_file, line_no, transaction_id, merchant_id,
           CASE WHEN NOT malformed AND merchant_id IS NOT NULL
                     AND merchant_id NOT IN (SELECT merchant_id FROM merchant_feed WHERE merchant_id IS NOT NULL)
                THEN list_append(rejection_reasons, 'merchant_id_inconnu') ELSE rejection_reasons END AS rejection_reasons
    FROM tagged
)
SELECT * FROM strict WHERE len(rejection_reasons) > 0
