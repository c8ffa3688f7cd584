-- Customer dimension with surrogate keys (DuckDB).
{customer_history_rows}
SELECT md5(customer_id || '/' || CAST(start_seq AS VARCHAR) || '/' || CAST(place AS VARCHAR)) AS customer_sk,
       * EXCLUDE (place, is_first), end_seq IS NULL AS is_current
FROM versions
