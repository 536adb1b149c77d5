WITH steps AS (
    SELECT * RENAME (datetime AS stamp),
        volume::DOUBLE - lag(volume::DOUBLE) OVER series AS more_volume,
        turnover::DOUBLE - lag(turnover::DOUBLE) OVER series AS more_turnover
    FROM priced_ticks WINDOW series AS (PARTITION BY symbol, exchange ORDER BY datetime, row_id)
),
built AS (
    SELECT symbol, exchange, date_trunc('minute', stamp) AS datetime, '1m' AS bar_interval,
        sum(if(isfinite(more_volume) AND more_volume > 0, more_volume, 0))::FLOAT AS volume,
        sum(if(isfinite(more_turnover) AND more_turnover > 0, more_turnover, 0))::FLOAT AS turnover,
        last(open_interest ORDER BY stamp, row_id) AS open_interest,
        first(last_price ORDER BY stamp, row_id) AS open_price,
        max(last_price) AS high_price, min(last_price) AS low_price,
        last(last_price ORDER BY stamp, row_id) AS close_price
    FROM steps GROUP BY ALL
)
SELECT built.*, row_id IS NULL AS added
FROM built LEFT JOIN first_bars USING (symbol, exchange, bar_interval, datetime)
