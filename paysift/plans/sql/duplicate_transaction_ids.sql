-- Ids on two or more lines (DuckDB).
{payment_fields}
SELECT transaction_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT source_file) AS BIGINT) AS n_files
FROM tagged GROUP BY ALL HAVING count(*) >= 2
