WITH classed AS (
    SELECT t.symbol, t.exchange, t.datetime::DATE AS tick_date,
        CASE WHEN b.row_id IS NULL THEN 'no_bar'
             WHEN (isfinite(b.low_price) AND isfinite(b.high_price)
                 AND b.low_price <= b.high_price) IS NOT TRUE THEN 'bad_bar'
             WHEN last_price > b.high_price THEN 'above_high'
             WHEN last_price < b.low_price THEN 'below_low'
             ELSE 'inside' END AS verdict
    FROM priced_ticks t LEFT JOIN first_bars b ON t.symbol = b.symbol AND t.exchange = b.exchange
        AND bar_interval = '1m' AND b.datetime = date_trunc('minute', t.datetime)
)
SELECT symbol, exchange, tick_date, count(*) AS tick_count,
    count(*) FILTER (verdict = 'no_bar') AS no_bar,
    count(*) FILTER (verdict = 'bad_bar') AS bad_bar,
    count(*) FILTER (verdict = 'above_high') AS above_high,
    count(*) FILTER (verdict = 'below_low') AS below_low,
    count(*) FILTER (verdict = 'inside') AS inside
FROM classed GROUP BY ALL
