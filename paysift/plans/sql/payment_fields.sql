-- Field text and rejection reasons of every payment line (DuckDB).
-- Used as the common prefix of the payment reference queries.
WITH parsed AS (
    SELECT source_file, line_no, raw_line, ingested_at, coalesce(json_type(jline) = 'OBJECT', false) AS is_obj, jline
    FROM (SELECT source_file, line_no, line AS raw_line, landed_at AS ingested_at,
                 CASE WHEN json_valid(line) THEN line END AS jline
          FROM payment_lines)
), fields AS (
    SELECT *,
        CASE WHEN is_obj THEN json_extract_string(jline, '$.transaction_id') END AS transaction_id,
        CASE WHEN is_obj THEN json_extract_string(jline, '$.customer_id') END AS customer_id,
        CASE WHEN is_obj THEN json_extract_string(jline, '$.merchant_id') END AS merchant_id,
        CASE WHEN is_obj THEN json_extract_string(jline, '$.amount') END AS amount,
        CASE WHEN is_obj THEN json_extract_string(jline, '$.currency') END AS currency,
        CASE WHEN is_obj THEN json_extract_string(jline, '$.channel') END AS channel,
        CASE WHEN is_obj THEN json_extract_string(jline, '$.status') END AS status,
        CASE WHEN is_obj THEN json_extract_string(jline, '$.event_ts') END AS event_ts,
        CASE WHEN is_obj THEN json_extract_string(jline, '$.device_os') END AS device_os
    FROM parsed
), typed AS (
    SELECT *,
        TRY_CAST(replace(amount, ',', '.') AS DECIMAL(12,2)) AS amount_clean,
        CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?')
             THEN TRY_CAST(event_ts AS TIMESTAMPTZ) END AS event_ts_clean,
        (NOT is_obj OR transaction_id IS NULL) AS malformed
    FROM fields
), tagged AS (
    SELECT *,
        list_filter([
            CASE WHEN malformed THEN 'ligne_json_illisible' END,
            CASE WHEN NOT malformed AND customer_id IS NULL THEN 'customer_id_null' END,
            CASE WHEN NOT malformed AND merchant_id IS NULL THEN 'merchant_id_null' END,
            CASE WHEN NOT malformed AND (amount_clean IS NULL OR amount_clean <= 0) THEN 'amount_invalide' END,
            CASE WHEN NOT malformed AND event_ts_clean IS NULL THEN 'event_ts_invalide' END,
            CASE WHEN NOT malformed AND event_ts_clean > ingested_at + INTERVAL 1 DAY THEN 'event_ts_futur' END,
            CASE WHEN NOT malformed AND (status IS NULL OR status NOT IN ('SUCCESS', 'FAILED', 'PENDING')) THEN 'status_invalide' END
        ], lambda x: x IS NOT NULL) AS rejection_reasons
    FROM typed
)
