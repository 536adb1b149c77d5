SELECT exchange, datetime::DATE AS day,
    list(epoch_us(local_time) - epoch_us(datetime)) AS delays
FROM ticks WHERE local_time IS NOT NULL GROUP BY ALL ORDER BY 1, 2
