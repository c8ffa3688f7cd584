-- Open versions of the customer history (DuckDB).
{customer_history_rows}
SELECT customer_id, full_name, phone, city, kyc_level, status, created_at, valid_from AS current_since
FROM history WHERE end_seq IS NULL
