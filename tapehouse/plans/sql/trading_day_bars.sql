WITH placed AS (
    SELECT *, if(isfinite(volume) AND volume > 0, volume::DOUBLE, NULL) AS weight
    FROM first_bars JOIN trading_sessions USING (exchange)
    WHERE bar_interval = '1m' AND isfinite(COLUMNS('price'))
        AND open_time <= datetime AND datetime < close_time
    QUALIFY session_id = min(session_id) OVER (PARTITION BY row_id)
)
SELECT symbol, exchange, trading_day, arg_min(open_price, datetime) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, datetime) AS close_price, coalesce(sum(weight), 0) AS volume,
    sum(weight * close_price) / sum(weight) AS vwap, count(*) AS source_bars
FROM placed GROUP BY symbol, exchange, trading_day
