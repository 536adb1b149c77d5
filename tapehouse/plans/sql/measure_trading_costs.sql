WITH usable AS (
    SELECT row_id, symbol, exchange, datetime, volume::DOUBLE AS volume,
        last_price::DOUBLE AS price, (bid_price_1::DOUBLE + ask_price_1::DOUBLE) / 2 AS mid
    FROM ticks
    WHERE isfinite(volume) AND bid_price_1 < ask_price_1
        AND isfinite(COLUMNS('^(last_price|..._price_1)$'))
        AND 0 NOT IN (last_price, bid_price_1, ask_price_1)
), stepped AS (
    SELECT *, lag(datetime) OVER tape AS previous_time, volume - lag(volume) OVER tape AS size,
        lag(mid) OVER tape AS base, nullif(sign(price - lag(price) OVER tape), 0) AS move
    FROM usable WINDOW tape AS (PARTITION BY symbol, exchange ORDER BY datetime, row_id)
), trades AS (
    SELECT *, coalesce(nullif(sign(price - base), 0), last_value(move IGNORE NULLS) OVER (
        PARTITION BY symbol, exchange ORDER BY datetime, row_id), 0) AS side
    FROM stepped
    QUALIFY size > 0 AND datetime <= previous_time + INTERVAL 60 SECOND
), last_of_time AS (
    SELECT symbol, exchange, datetime, arg_max(mid, row_id) AS later FROM usable GROUP BY ALL
)
SELECT t.symbol, t.exchange, t.datetime::DATE AS tick_date, count(*) AS trade_count,
    sum(if(side = 1, size, 0)) AS buy_volume, sum(if(side = -1, size, 0)) AS sell_volume,
    sum(if(side = 0, size, 0)) AS unsigned_volume,
    sum(side * size * (price - base)) AS spread_cost,
    sum(side * size * (later - base)) AS price_impact
FROM trades t ASOF JOIN last_of_time l
    ON t.symbol = l.symbol AND t.exchange = l.exchange
    AND t.datetime + INTERVAL 60 SECOND >= l.datetime
GROUP BY ALL
