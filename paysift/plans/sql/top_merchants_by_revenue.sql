-- Ten merchants with the highest successful revenue per currency (DuckDB).
{payment_fields}
{silver_rows}
SELECT currency, CAST(rank AS INTEGER) AS rank, merchant_id, revenue, nb_success FROM (
    SELECT currency, merchant_id, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, CAST(count(*) AS BIGINT) AS nb_success,
           row_number() OVER (PARTITION BY currency ORDER BY sum(amount) DESC, merchant_id) AS rank
    FROM silver WHERE status = 'SUCCESS' GROUP BY currency, merchant_id)
WHERE rank <= 10
