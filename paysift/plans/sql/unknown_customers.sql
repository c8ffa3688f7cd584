-- Customer ids of readable lines never inserted by the change feed (DuckDB).
{payment_fields}
SELECT customer_id, CAST(count(*) AS BIGINT) AS n_lines FROM tagged
WHERE is_obj AND (customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_cdc WHERE op = 'INSERT'))
GROUP BY ALL
