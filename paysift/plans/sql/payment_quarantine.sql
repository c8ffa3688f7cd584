-- Quarantined payment lines with their reasons (DuckDB).
{payment_fields}
SELECT source_file, line_no, raw_line, transaction_id, customer_id, merchant_id, amount, status, event_ts,
       rejection_reasons, ingested_at
FROM tagged WHERE len(rejection_reasons) > 0
