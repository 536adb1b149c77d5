SELECT batch_id, symbol, exchange, count(*) AS record_count,
    count(DISTINCT datetime) AS distinct_times,
    min(datetime) AS start_time, max(datetime) AS end_time,
    list(datetime ORDER BY record_id) = list(datetime ORDER BY datetime) AS in_time_order,
    count(*) OVER (PARTITION BY batch_id) AS series_in_batch,
    min(record_id) = min(min(record_id)) OVER (PARTITION BY batch_id) AS leads_batch
FROM keyed_tick_records GROUP BY batch_id, symbol, exchange
