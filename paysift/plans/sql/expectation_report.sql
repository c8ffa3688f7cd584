-- Pass and fail counts per quality rule (DuckDB).
{payment_fields}
, rules AS (SELECT unnest(['ligne_json_illisible', 'customer_id_null', 'merchant_id_null', 'amount_invalide',
                          'event_ts_invalide', 'event_ts_futur', 'status_invalide']) AS rule),
total AS (SELECT count(*) AS n FROM tagged)
SELECT rule, CAST(n - nf AS BIGINT) AS n_pass, CAST(nf AS BIGINT) AS n_fail,
       CAST(round(CAST(n - nf AS DECIMAL(38,10)) / n, 4) AS DOUBLE) AS pass_rate
FROM (SELECT rule, (SELECT count(*) FROM tagged WHERE list_contains(rejection_reasons, rules.rule)) AS nf FROM rules), total
