SELECT symbol, exchange, count(last_price) AS priced_rows FROM ticks GROUP BY ALL
