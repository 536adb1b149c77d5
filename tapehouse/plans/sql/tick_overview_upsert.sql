SELECT symbol, exchange, count(last_price) AS overview_count,
    min(datetime) AS start_time, max(datetime) AS end_time
FROM ticks GROUP BY ALL
UNION ALL BY NAME
SELECT * FROM tick_overview ANTI JOIN ticks USING (symbol, exchange)
