-- Customer versions rebuilt from the change feed (DuckDB).
{customer_history_rows}
SELECT * FROM history
