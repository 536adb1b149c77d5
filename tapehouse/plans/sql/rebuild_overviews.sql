SELECT kind, symbol, exchange, bar_interval, priced_rows AS overview_count,
    first_time AS start_time, last_time AS end_time
FROM stored_series
