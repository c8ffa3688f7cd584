-- Files where device_os is populated, ranked in file order (DuckDB).
{payment_fields}
SELECT source_file, CAST(count(*) AS BIGINT) AS n_lines, CAST(row_number() OVER (ORDER BY source_file) AS INTEGER) AS file_rank
FROM tagged WHERE is_obj AND device_os IS NOT NULL GROUP BY source_file
