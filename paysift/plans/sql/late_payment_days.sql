-- Late clean payments per event day (DuckDB).
{payment_fields}
{silver_rows}
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS n_payments,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_ts) > 86400000000) AS BIGINT) AS n_late,
       max((epoch_us(ingested_at) - epoch_us(event_ts)) / 3600000000.0) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_ts) > 86400000000) AS max_lateness_hours
FROM silver GROUP BY ALL
