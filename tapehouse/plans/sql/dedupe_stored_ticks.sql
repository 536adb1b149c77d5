WITH versions AS (
    SELECT * EXCLUDE (row_id), min(row_id) AS first_row, count(*) AS copies FROM ticks GROUP BY ALL
)
SELECT symbol, exchange, datetime, min(first_row) AS kept_row_id,
    (sum(copies) - 1)::BIGINT AS removed_rows, count(*) > 1 AS conflicting,
    count(*) OVER (PARTITION BY symbol, exchange) AS series_rows_after
FROM versions GROUP BY symbol, exchange, datetime
QUALIFY removed_rows > 0
