SELECT coalesce(gateway_name, '') AS gateway_name, exchange,
    time_bucket(INTERVAL 5 MINUTE, datetime) AS window_start,
    count(*) AS delivered_rows, count(DISTINCT record_id) AS record_count,
    count(DISTINCT symbol) AS symbol_count,
    count(DISTINCT record_id) FILTER ((isfinite(last_price) AND last_price <> 0) IS NOT TRUE)
        AS unpriced_records,
    max(epoch_us(local_time) - epoch_us(datetime)) AS max_delay_us
FROM keyed_tick_records JOIN (SELECT record_id FROM tick_feed) delivered USING (record_id)
GROUP BY 1, 2, 3
