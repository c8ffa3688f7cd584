-- Quarantined lines per file and reason (DuckDB).
{payment_fields}
SELECT source_file, reason, CAST(count(*) AS BIGINT) AS n_lines
FROM (SELECT source_file, unnest(rejection_reasons) AS reason FROM tagged) GROUP BY ALL
