SELECT kind, symbol, exchange, bar_interval, last_time,
    last_time < TIMESTAMP '2024-10-25 00:00:00' AS purged,
    if(purged, priced_rows, 0) AS deleted_count, if(purged, 0, stored_rows) AS rows_after
FROM stored_series
