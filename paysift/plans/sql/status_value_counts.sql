-- Lines per status field text, NULL for lines without one (DuckDB).
{payment_fields}
SELECT status, CAST(count(*) AS BIGINT) AS n_lines FROM tagged GROUP BY ALL
