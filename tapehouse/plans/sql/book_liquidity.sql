WITH quotes AS (
    SELECT symbol, exchange, datetime, bid_price_1::DOUBLE AS bid, ask_price_1::DOUBLE AS ask,
        if(isfinite(COLUMNS('_volume_')), greatest(COLUMNS('_volume_')::DOUBLE, 0), 0),
        least(60, (epoch_us(lead(datetime, 1, datetime) OVER (PARTITION BY symbol, exchange
            ORDER BY datetime, row_id)) - epoch_us(datetime)) / 1e6) AS weight
    FROM ticks WHERE isfinite(ask_price_1) AND 0 < bid_price_1 AND bid_price_1 < ask_price_1
)
SELECT symbol, exchange, date_trunc('hour', datetime) AS hour_start, sum(weight) AS quoted_seconds,
    sum(weight * 20000 * (ask - bid) / (ask + bid)) / sum(weight) AS spread_bps,
    sum(weight * (bid_volume_1 + bid_volume_2 + bid_volume_3 + bid_volume_4 + bid_volume_5))
        / sum(weight) AS bid_depth,
    sum(weight * (ask_volume_1 + ask_volume_2 + ask_volume_3 + ask_volume_4 + ask_volume_5))
        / sum(weight) AS ask_depth
FROM quotes GROUP BY 1, 2, 3 HAVING sum(weight) > 0
