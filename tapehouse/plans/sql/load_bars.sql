SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY datetime, row_id) AS seq_no,
    s.* EXCLUDE (row_id), epoch_us(datetime - INTERVAL 8 HOUR) AS epoch_us, 'DB' AS gateway_name
FROM bars s JOIN requests USING (symbol, exchange, bar_interval)
WHERE kind = 'bar' AND datetime BETWEEN range_start AND range_end
