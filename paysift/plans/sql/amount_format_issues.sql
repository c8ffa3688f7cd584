-- Readable lines with a missing or comma amount (DuckDB).
{payment_fields}
SELECT source_file, line_no, transaction_id, amount FROM tagged
WHERE is_obj AND (amount IS NULL OR contains(amount, ','))
