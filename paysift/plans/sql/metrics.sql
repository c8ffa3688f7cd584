CAST(count(*) AS BIGINT) AS nb_transactions,
CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS nb_success,
CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS nb_failed,
CAST(sum(amount) FILTER (WHERE status = 'SUCCESS') AS DECIMAL(22,2)) AS revenue,
CAST(CAST((CAST(sum(amount) FILTER (WHERE status = 'SUCCESS') * 100 AS HUGEINT) * 20000 + count(*) FILTER (WHERE status = 'SUCCESS'))
           // (2 * count(*) FILTER (WHERE status = 'SUCCESS')) AS DECIMAL(22,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(16,6)) AS avg_basket,
CAST(round(CAST(count(*) FILTER (WHERE status = 'FAILED') AS DECIMAL(38,10)) / count(*), 4) AS DOUBLE) AS failure_rate
