-- Customer versions valid at 2024-03-15 00:00 UTC (DuckDB).
{customer_history_rows}
SELECT customer_id, full_name, phone, city, kyc_level, status, created_at, start_seq FROM history
WHERE valid_from <= TIMESTAMPTZ '2024-03-15 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2024-03-15 00:00:00+00' < valid_to)
