SELECT symbol, exchange, bar_interval, count(close_price) AS overview_count,
    min(datetime) AS start_time, max(datetime) AS end_time
FROM bars GROUP BY ALL
UNION ALL BY NAME
SELECT * FROM bar_overview ANTI JOIN bars USING (symbol, exchange, bar_interval)
