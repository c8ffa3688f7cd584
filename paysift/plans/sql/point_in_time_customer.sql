-- Each Silver payment with the customer version valid at payment time (DuckDB).
{customer_history_rows}
,
{payment_fields_tail}
{silver_rows}
SELECT s.transaction_id, s.customer_id, s.event_ts, h.start_seq AS version_start_seq, h.city, h.kyc_level
FROM silver s
LEFT JOIN versions h
  ON h.customer_id = s.customer_id
 AND (h.is_first OR h.valid_from <= s.event_ts)
 AND (h.valid_to IS NULL OR s.event_ts < h.valid_to)
