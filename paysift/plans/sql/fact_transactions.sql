-- Payment fact keyed to customer version, merchant member and day (DuckDB).
{customer_history_rows}
,
{payment_fields_tail}
{silver_rows}
, listed AS (SELECT DISTINCT merchant_id FROM merchant_feed UNION SELECT '#UNKNOWN')
SELECT s.transaction_id, s.customer_id,
       CASE WHEN h.start_seq IS NOT NULL THEN md5(s.customer_id || '/' || CAST(h.start_seq AS VARCHAR) || '/' || CAST(h.place AS VARCHAR)) END AS customer_sk,
       CASE WHEN s.merchant_id IN (SELECT merchant_id FROM listed) THEN s.merchant_id ELSE '#UNKNOWN' END AS merchant_key,
       CAST(strftime(timezone('UTC', s.event_ts), '%Y%m%d') AS INTEGER) AS date_key,
       s.event_ts, s.amount, s.currency, s.channel, s.status, s.device_os
FROM silver s
LEFT JOIN versions h
  ON h.customer_id = s.customer_id
 AND (h.is_first OR h.valid_from <= s.event_ts)
 AND (h.valid_to IS NULL OR s.event_ts < h.valid_to)
