WITH closes AS (SELECT * FROM first_bars WHERE bar_interval = '1m' AND isfinite(close_price)),
spans AS (SELECT symbol, exchange, max(datetime) AS latest FROM closes GROUP BY ALL),
grid AS (SELECT * FROM spans JOIN trading_minutes USING (exchange) WHERE datetime <= latest)
SELECT g.symbol, g.exchange, g.datetime, close_price, c.datetime AS source_time,
    c.datetime < g.datetime AS carried
FROM grid g ASOF JOIN closes c
    ON g.symbol = c.symbol AND g.exchange = c.exchange AND g.datetime >= c.datetime
