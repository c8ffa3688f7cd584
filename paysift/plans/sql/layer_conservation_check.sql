-- Per file: lines, quarantined, kept in Silver and dropped copies (DuckDB).
{payment_fields}
{silver_rows}
, f AS (SELECT source_file, count(*) AS n_lines, count(*) FILTER (WHERE len(rejection_reasons) > 0) AS n_quarantine,
               count(*) FILTER (WHERE len(rejection_reasons) = 0) AS n_valid FROM tagged GROUP BY source_file),
k AS (SELECT source_file, count(*) AS n_silver FROM silver GROUP BY source_file)
SELECT f.source_file, CAST(n_lines AS BIGINT) AS n_lines, CAST(n_quarantine AS BIGINT) AS n_quarantine,
       CAST(coalesce(n_silver, 0) AS BIGINT) AS n_silver, CAST(n_valid - coalesce(n_silver, 0) AS BIGINT) AS n_dropped,
       n_lines = n_quarantine + n_valid AS balanced
FROM f LEFT JOIN k USING (source_file)
