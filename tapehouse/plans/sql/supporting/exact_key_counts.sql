WITH keys AS (
    SELECT 'bar' AS kind, true AS stored, exchange, symbol, bar_interval,
        epoch_us(datetime - INTERVAL 8 HOUR) AS instant FROM bars
    UNION ALL SELECT 'tick', true, exchange, symbol, '',
        epoch_us(datetime - INTERVAL 8 HOUR) FROM ticks
    UNION ALL SELECT 'bar', false, exchange, symbol, bar_interval, epoch_us(datetime)
        FROM bar_feed
    UNION ALL SELECT 'tick', false, exchange, symbol, '', epoch_us(datetime) FROM tick_feed
)
SELECT kind, exchange, count(*) FILTER (stored) AS stored_rows,
    count(*) FILTER (NOT stored) AS feed_rows,
    count(DISTINCT (symbol, bar_interval, instant)) FILTER (stored) AS stored_keys,
    count(DISTINCT (symbol, bar_interval, instant)) FILTER (NOT stored) AS feed_keys,
    count(DISTINCT (symbol, bar_interval, instant)) AS combined_keys
FROM keys WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL ORDER BY 1, 2
