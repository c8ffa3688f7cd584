-- Exact lower quartiles of readable amounts (DuckDB).
{payment_fields}
, v AS (
    SELECT TRY_CAST(amount AS DOUBLE) AS v FROM tagged
    WHERE is_obj AND amount IS NOT NULL AND NOT contains(amount, ',')
)
SELECT CAST(count(*) AS BIGINT) AS n_values, min(v) AS min_amount,
       quantile_disc(v, 0.25) AS p25, quantile_disc(v, 0.5) AS p50, quantile_disc(v, 0.75) AS p75, max(v) AS max_amount
FROM v WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)
