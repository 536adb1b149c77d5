SELECT symbol, exchange, date_trunc('minute', stamp) AS datetime,
    first(last_price ORDER BY stamp, batch_id, record_id) AS open_price,
    max(last_price) AS high_price, min(last_price) AS low_price,
    last(last_price ORDER BY stamp, batch_id, record_id) AS close_price,
    last(volume ORDER BY stamp, batch_id, record_id) AS day_volume,
    last(open_interest ORDER BY stamp, batch_id, record_id) AS open_interest,
    count(*) AS tick_count
FROM (SELECT * RENAME (datetime AS stamp) FROM keyed_tick_records)
WHERE isfinite(last_price) AND last_price <> 0
GROUP BY ALL
