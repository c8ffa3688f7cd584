-- Gap-free calendar over the Silver event days (DuckDB).
{payment_fields}
{silver_rows}
, days AS (SELECT DISTINCT CAST(timezone('UTC', event_ts) AS DATE) AS d FROM silver),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date FROM days)
SELECT date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day_of_month, CAST(isodow(date) AS INTEGER) AS day_of_week,
       isodow(date) >= 6 AS is_weekend, date IN (SELECT d FROM days) AS has_payments
FROM cal
