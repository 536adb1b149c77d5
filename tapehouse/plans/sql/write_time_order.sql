SELECT row_id, symbol, exchange, datetime,
    row_number() OVER (PARTITION BY symbol, exchange ORDER BY datetime, row_id) AS position_no
FROM ticks
