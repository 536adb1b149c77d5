SELECT symbol, exchange, bar_interval, count(DISTINCT datetime) AS offered_times,
    min(datetime) AS first_offered, max(datetime) AS last_offered,
    count(DISTINCT batch_id) = 1 AS single_batch
FROM accepted_bars GROUP BY ALL
