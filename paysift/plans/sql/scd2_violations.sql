-- Customers whose versions overlap or have several open versions (DuckDB).
{customer_history_rows}
, nx AS (SELECT *, lead(start_seq) OVER (PARTITION BY customer_id ORDER BY start_seq) AS next_start FROM history)
SELECT customer_id,
       CAST(count(*) FILTER (WHERE next_start IS NOT NULL AND (end_seq IS NULL OR next_start < end_seq)) AS BIGINT) AS n_overlaps,
       CAST(count(*) FILTER (WHERE end_seq IS NULL) AS BIGINT) AS n_open
FROM nx GROUP BY customer_id
HAVING count(*) FILTER (WHERE next_start IS NOT NULL AND (end_seq IS NULL OR next_start < end_seq)) > 0
    OR count(*) FILTER (WHERE end_seq IS NULL) > 1
