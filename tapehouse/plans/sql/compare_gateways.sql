WITH firsts AS (
    SELECT * FROM keyed_tick_records
    QUALIFY row_number() OVER (
        PARTITION BY gateway_name, symbol, exchange, datetime ORDER BY batch_id, record_id) = 1
)
SELECT exchange, a.gateway_name AS gateway_a, b.gateway_name AS gateway_b, count(*) AS shared_ticks,
    count(*) FILTER (isfinite(a.last_price) AND isfinite(b.last_price)
        AND a.last_price <> b.last_price) AS price_conflicts,
    count(*) FILTER (a.local_time < b.local_time) AS a_first,
    count(*) FILTER (b.local_time < a.local_time) AS b_first
FROM firsts a JOIN firsts b USING (symbol, exchange, datetime)
WHERE a.gateway_name < b.gateway_name GROUP BY ALL
