SELECT symbol, exchange, bar_interval, count(close_price) AS priced_rows FROM bars GROUP BY ALL
