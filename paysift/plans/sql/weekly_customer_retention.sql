-- Customers of each first-payment week who paid in that and every later week (DuckDB).
{payment_fields}
{silver_rows}
, weeks AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', timezone('UTC', event_ts)) AS DATE) AS week
  FROM silver WHERE status = 'SUCCESS'
), cohorts AS (
  SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY customer_id
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, cohort_size,
       count(*) AS n_active, count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
