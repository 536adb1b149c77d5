SELECT row_id, symbol, exchange, datetime,
    lead(bid_price_1) OVER series > bid_price_1 AS moved_up
FROM ticks
WHERE isfinite(COLUMNS('_1$')) AND COLUMNS('_1$') > 0 AND bid_price_1 < ask_price_1
WINDOW series AS (PARTITION BY symbol, exchange ORDER BY datetime, row_id)
QUALIFY datetime >= '2024-11-04' AND lead(bid_price_1) OVER series <> bid_price_1
    AND lead(datetime) OVER series <= datetime + INTERVAL 60 SECOND
