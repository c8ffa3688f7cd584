-- Precision and recall of the rules against the fraud labels (DuckDB).
{payment_fields}
{silver_rows}
, t AS (SELECT *, epoch_us(event_ts) AS us FROM silver),
n AS (SELECT *, count(*) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN CURRENT ROW AND 120000000 FOLLOWING) AS fwd FROM t),
b AS (SELECT *, max(fwd) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN 120000000 PRECEDING AND CURRENT ROW) AS burst_size FROM n),
alerts AS (
    SELECT transaction_id, 'burst' AS scope FROM b WHERE burst_size >= 10
    UNION SELECT transaction_id, 'big_amount' FROM silver WHERE amount >= 2000
),
a AS (SELECT DISTINCT transaction_id, scope FROM (SELECT * FROM alerts UNION ALL SELECT transaction_id, 'overall' FROM alerts)),
tr AS (SELECT DISTINCT transaction_id, scope FROM (SELECT transaction_id, scenario AS scope FROM fraud_truth
                                                   UNION ALL SELECT transaction_id, 'overall' FROM fraud_truth)),
scopes AS (SELECT unnest(['burst', 'big_amount', 'overall']) AS scope),
c AS (
    SELECT s.scope,
           (SELECT count(*) FROM a WHERE a.scope = s.scope) AS n_alerted,
           (SELECT count(*) FROM tr WHERE tr.scope = s.scope) AS n_truth,
           (SELECT count(*) FROM a JOIN tr USING (transaction_id, scope) WHERE a.scope = s.scope) AS n_tp
    FROM scopes s
)
SELECT scope, CAST(n_alerted AS BIGINT) AS n_alerted, CAST(n_truth AS BIGINT) AS n_truth, CAST(n_tp AS BIGINT) AS n_true_positive,
       CASE WHEN n_alerted > 0 THEN n_tp / n_alerted END AS precision,
       CASE WHEN n_truth > 0 THEN n_tp / n_truth END AS recall
FROM c
