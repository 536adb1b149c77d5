SELECT 'bar' AS kind, symbol, exchange, bar_interval, count(*) AS stored_rows
FROM saved_bars GROUP BY symbol, exchange, bar_interval
UNION ALL
SELECT 'tick', symbol, exchange, '', count(*) FROM saved_ticks GROUP BY symbol, exchange
