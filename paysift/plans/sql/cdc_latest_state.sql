-- Latest event per customer by the history's order; deletes give no row (DuckDB).
WITH ev AS (
    SELECT *, CASE op WHEN 'INSERT' THEN 0 WHEN 'UPDATE' THEN 1 WHEN 'DELETE' THEN 2 ELSE 1 END AS op_rank
    FROM customer_cdc
), last AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC, op_rank DESC, full_name DESC NULLS LAST,
        phone DESC NULLS LAST, city DESC NULLS LAST, kyc_level DESC NULLS LAST, status DESC NULLS LAST,
        created_at DESC NULLS LAST, changed_at DESC NULLS LAST, source_file DESC NULLS LAST, landed_at DESC NULLS LAST) AS rn
    FROM ev
)
SELECT customer_id, full_name, phone, city, kyc_level, status, created_at, seq AS last_seq
FROM last WHERE rn = 1 AND op <> 'DELETE'
