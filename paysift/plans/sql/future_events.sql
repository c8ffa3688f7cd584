-- Readable lines dated at or after 2099-01-01 (DuckDB).
{payment_fields}
SELECT source_file, line_no, transaction_id, event_ts_clean AS event_ts, ingested_at FROM tagged
WHERE is_obj AND event_ts_clean >= TIMESTAMPTZ '2099-01-01 00:00:00+00'
