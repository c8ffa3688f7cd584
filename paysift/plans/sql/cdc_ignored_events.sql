-- Distinct change events the history drops, with the reason and copy count (DuckDB).
WITH ev AS (
    SELECT op, seq, changed_at, customer_id, full_name, phone, city, kyc_level, status, created_at, source_file, landed_at,
           count(*) AS n_copies,
           CASE op WHEN 'INSERT' THEN 0 WHEN 'UPDATE' THEN 1 WHEN 'DELETE' THEN 2 ELSE 1 END AS op_rank
    FROM customer_cdc GROUP BY ALL
), ordered AS (
    SELECT *, row_number() OVER w AS rn, lag(op) OVER w AS prev_op,
        lag(full_name) OVER w AS p_full_name, lag(phone) OVER w AS p_phone, lag(city) OVER w AS p_city,
        lag(kyc_level) OVER w AS p_kyc_level, lag(status) OVER w AS p_status, lag(created_at) OVER w AS p_created_at
    FROM ev
    WINDOW w AS (PARTITION BY customer_id ORDER BY seq, op_rank, full_name NULLS FIRST, phone NULLS FIRST,
                 city NULLS FIRST, kyc_level NULLS FIRST, status NULLS FIRST, created_at NULLS FIRST,
                 changed_at NULLS FIRST, source_file NULLS FIRST, landed_at NULLS FIRST)
), judged AS (
    SELECT *, CASE WHEN op = 'DELETE' THEN rn > 1 AND prev_op <> 'DELETE'
                   ELSE rn = 1 OR prev_op = 'DELETE' OR NOT (
                        full_name IS NOT DISTINCT FROM p_full_name AND phone IS NOT DISTINCT FROM p_phone
                        AND city IS NOT DISTINCT FROM p_city AND kyc_level IS NOT DISTINCT FROM p_kyc_level
                        AND status IS NOT DISTINCT FROM p_status AND created_at IS NOT DISTINCT FROM p_created_at) END AS kept
    FROM ordered
)
SELECT customer_id, seq, op, changed_at, source_file,
       CASE WHEN op = 'DELETE' THEN 'repeated_delete' ELSE 'no_change' END AS reason, CAST(n_copies AS BIGINT) AS n_copies
FROM judged WHERE NOT kept
