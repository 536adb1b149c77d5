WITH RECURSIVE numbered AS (
    SELECT symbol, exchange, bar_interval, datetime, price,
        row_number() OVER (ORDER BY symbol, exchange, bar_interval, datetime) AS n,
        datetime = min(datetime) OVER (PARTITION BY symbol, exchange, bar_interval) AS opens
    FROM positive_closes
),
walk(n, ema_12, ema_26) AS (
    SELECT n, price, price FROM numbered WHERE opens
    UNION ALL
    SELECT b.n, ema_12 + (price - ema_12) * 2 / 13, ema_26 + (price - ema_26) * 2 / 27
    FROM walk JOIN numbered b ON b.n = walk.n + 1 AND NOT opens
)
SELECT symbol, exchange, bar_interval, datetime, ema_12, ema_26 FROM numbered JOIN walk USING (n)
