-- Shared prefix: the customer history as a CTE named history (DuckDB).
WITH ev AS (
    SELECT *, CASE op WHEN 'INSERT' THEN 0 WHEN 'UPDATE' THEN 1 WHEN 'DELETE' THEN 2 ELSE 1 END AS op_rank
    FROM customer_cdc
), ordered AS (
    SELECT *,
        row_number() OVER w AS rn,
        lag(op) OVER w AS prev_op,
        lag(full_name) OVER w AS p_full_name, lag(phone) OVER w AS p_phone, lag(city) OVER w AS p_city,
        lag(kyc_level) OVER w AS p_kyc_level, lag(status) OVER w AS p_status, lag(created_at) OVER w AS p_created_at
    FROM ev
    WINDOW w AS (PARTITION BY customer_id ORDER BY seq, op_rank, full_name NULLS FIRST, phone NULLS FIRST,
                 city NULLS FIRST, kyc_level NULLS FIRST, status NULLS FIRST, created_at NULLS FIRST,
                 changed_at NULLS FIRST, source_file NULLS FIRST, landed_at NULLS FIRST)
), kept AS (
    SELECT * FROM ordered
    WHERE CASE WHEN op = 'DELETE' THEN rn > 1 AND prev_op <> 'DELETE'
               ELSE rn = 1 OR prev_op = 'DELETE' OR NOT (
                    full_name IS NOT DISTINCT FROM p_full_name AND phone IS NOT DISTINCT FROM p_phone
                    AND city IS NOT DISTINCT FROM p_city AND kyc_level IS NOT DISTINCT FROM p_kyc_level
                    AND status IS NOT DISTINCT FROM p_status AND created_at IS NOT DISTINCT FROM p_created_at) END
), bounded AS (
    SELECT *,
        max(changed_at) OVER (w2 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS valid_from,
        lead(seq) OVER w2 AS end_seq
    FROM kept
    WINDOW w2 AS (PARTITION BY customer_id ORDER BY seq, op_rank, full_name NULLS FIRST, phone NULLS FIRST,
                  city NULLS FIRST, kyc_level NULLS FIRST, status NULLS FIRST, created_at NULLS FIRST,
                  changed_at NULLS FIRST, source_file NULLS FIRST, landed_at NULLS FIRST)
), closed AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY seq, op_rank, full_name NULLS FIRST,
                  phone NULLS FIRST, city NULLS FIRST, kyc_level NULLS FIRST, status NULLS FIRST,
                  created_at NULLS FIRST, changed_at NULLS FIRST, source_file NULLS FIRST, landed_at NULLS FIRST) AS valid_to
    FROM bounded
), history AS (
    SELECT customer_id, full_name, phone, city, kyc_level, status, created_at,
           seq AS start_seq, end_seq, valid_from, valid_to
    FROM closed WHERE op <> 'DELETE'
), versions AS (
    SELECT *,
        row_number() OVER (PARTITION BY customer_id, start_seq ORDER BY end_seq NULLS LAST, valid_from, valid_to NULLS LAST, full_name NULLS FIRST, phone NULLS FIRST,
             city NULLS FIRST, kyc_level NULLS FIRST, status NULLS FIRST, created_at NULLS FIRST) AS place,
        row_number() OVER (PARTITION BY customer_id ORDER BY start_seq, end_seq NULLS LAST, valid_from, valid_to NULLS LAST, full_name NULLS FIRST, phone NULLS FIRST,
             city NULLS FIRST, kyc_level NULLS FIRST, status NULLS FIRST, created_at NULLS FIRST) = 1 AS is_first
    FROM history
)
