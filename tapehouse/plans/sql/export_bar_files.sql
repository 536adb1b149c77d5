SELECT symbol, exchange, bar_interval, count(*) AS row_count, count(close_price) AS priced_rows,
    strftime(min(datetime), '%Y-%m-%dT%H:%M:%S.%f+08:00') AS first_stamp,
    strftime(max(datetime), '%Y-%m-%dT%H:%M:%S.%f+08:00') AS last_stamp,
    coalesce(sum(abs(close_price::DOUBLE)) FILTER (isfinite(close_price)), 0) AS price_sum
FROM first_bars GROUP BY ALL
