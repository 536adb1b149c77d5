SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY datetime, row_id) AS seq_no,
    symbol, exchange, bar_interval, datetime, close_price
FROM bars JOIN requests USING (symbol, exchange, bar_interval)
WHERE kind = 'bar' AND datetime BETWEEN range_start AND range_end
