WITH usable AS (
    SELECT *, date_trunc('hour', datetime) AS clock_hour FROM first_bars
    WHERE isfinite(COLUMNS('volume|price'))
)
SELECT symbol, exchange, h.datetime, count(m.row_id) AS minute_bars,
    h.open_price = arg_min(m.open_price, m.datetime) AS open_ok,
    h.high_price = max(m.high_price) AS high_ok, h.low_price = min(m.low_price) AS low_ok,
    h.close_price = arg_max(m.close_price, m.datetime) AS close_ok,
    h.volume, sum(m.volume::DOUBLE) AS minute_volume
FROM (FROM usable WHERE bar_interval = '1h') h
LEFT JOIN (FROM usable WHERE bar_interval = '1m') m USING (symbol, exchange, clock_hour)
GROUP BY symbol, exchange, h.datetime, h.open_price, h.high_price, h.low_price, h.close_price,
    h.volume
