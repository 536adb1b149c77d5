WITH offers AS (
    SELECT batch_id, symbol, exchange, bar_interval, count(DISTINCT datetime) AS offered
    FROM accepted_bars GROUP BY ALL
),
kept AS (
    SELECT * FROM accepted_bars QUALIFY row_number() OVER (
        PARTITION BY symbol, exchange, bar_interval, datetime ORDER BY batch_id, record_id) = 1
)
SELECT o.batch_id, symbol, exchange, bar_interval, offered,
    count(*) FILTER (a.batch_id = o.batch_id) AS inserted,
    if(min(a.batch_id) = o.batch_id, offered, count(close_price)) AS overview_count,
    min(datetime) AS start_time, max(datetime) AS end_time
FROM offers o JOIN kept a USING (symbol, exchange, bar_interval)
WHERE a.batch_id <= o.batch_id
GROUP BY 1, 2, 3, 4, 5
