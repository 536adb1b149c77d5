SELECT if(datetime < TIMESTAMP '2024-11-01 00:00:00', 'archive', 'live') AS store_name,
    symbol, exchange, count(*) AS row_count, count(last_price) AS overview_count,
    min(datetime) AS start_time, max(datetime) AS end_time
FROM ticks GROUP BY ALL
