-- Consecutive customer versions with different cities (DuckDB).
{customer_history_rows}
, pairs AS (
    SELECT *, lag(city) OVER (PARTITION BY customer_id ORDER BY start_seq) AS from_city,
              row_number() OVER (PARTITION BY customer_id ORDER BY start_seq) AS k
    FROM history
)
SELECT customer_id, start_seq AS moved_seq, from_city, city AS to_city, valid_from AS moved_at
FROM pairs WHERE k > 1 AND city IS DISTINCT FROM from_city
