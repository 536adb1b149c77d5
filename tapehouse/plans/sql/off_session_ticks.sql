SELECT row_id, symbol, exchange, datetime,
    max(close_time) FILTER (close_time <= datetime) AS previous_close,
    min(open_time) FILTER (open_time > datetime) AS next_open
FROM ticks LEFT JOIN trading_sessions USING (exchange)
GROUP BY row_id, symbol, exchange, datetime
HAVING count(*) FILTER (open_time <= datetime AND datetime < close_time) = 0
