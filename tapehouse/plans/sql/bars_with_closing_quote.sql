WITH quotes AS (
    SELECT * FROM ticks
    WHERE isfinite(bid_price_1) AND isfinite(ask_price_1) AND bid_price_1 <> 0 AND ask_price_1 <> 0
)
SELECT b.row_id, b.symbol, b.exchange, b.datetime, close_price, q.datetime AS quote_time,
    bid_price_1, ask_price_1
FROM bars b LEFT JOIN quotes q ON b.symbol = q.symbol AND b.exchange = q.exchange
    AND q.datetime < b.datetime + INTERVAL 60 SECOND
    AND q.datetime >= b.datetime - INTERVAL 240 SECOND
WHERE bar_interval = '1m'
QUALIFY row_number() OVER (PARTITION BY b.row_id ORDER BY q.datetime DESC, q.row_id) = 1
