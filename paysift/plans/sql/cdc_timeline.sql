-- First 50 change events by customer and sequence (DuckDB).
SELECT CAST(row_number() OVER (ORDER BY customer_id, seq, op, changed_at, source_file) AS INTEGER) AS rank,
       customer_id, seq, op, changed_at, city, kyc_level, status, source_file
FROM customer_cdc ORDER BY customer_id, seq, op, changed_at, source_file LIMIT 50
