-- Lines that are not one JSON object (DuckDB).
{payment_fields}
SELECT source_file, line_no, raw_line, ingested_at FROM tagged WHERE NOT is_obj
