SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY datetime DESC))::INTEGER AS bars_back,
    b.* EXCLUDE (symbol, exchange, bar_interval)
FROM first_bars b JOIN requests USING (symbol, exchange, bar_interval)
WHERE kind = 'bar' AND datetime < range_start
QUALIFY bars_back <= 20
