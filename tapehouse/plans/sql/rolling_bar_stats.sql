WITH steps AS (
    SELECT *, ln(price / lag(price) OVER (
        PARTITION BY symbol, exchange, bar_interval ORDER BY datetime)) AS log_return
    FROM positive_closes
)
SELECT symbol, exchange, bar_interval, datetime, log_return,
    if(count(*) OVER recent = 20, avg(price) OVER recent, NULL) AS mean_20,
    if(count(*) OVER recent = 20, max(close_price) OVER recent, NULL) AS high_20,
    if(count(*) OVER recent = 20, min(close_price) OVER recent, NULL) AS low_20,
    if(count(log_return) OVER recent = 20, stddev_samp(log_return) OVER recent, NULL)
        AS volatility_20
FROM steps
WINDOW recent AS (PARTITION BY symbol, exchange, bar_interval ORDER BY datetime ROWS 19 PRECEDING)
