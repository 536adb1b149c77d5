WITH asked AS (
    SELECT request_id, symbol, exchange, bar_interval,
        request_id = min(request_id) OVER (PARTITION BY symbol, exchange, bar_interval) AS effective
    FROM delete_requests WHERE kind = 'bar'
),
held AS (
    SELECT symbol, exchange, bar_interval, count(close_price) AS priced, count(*) AS total
    FROM bars GROUP BY ALL
)
SELECT request_id, symbol, exchange, bar_interval,
    if(effective, coalesce(priced, 0), 0) AS deleted_count,
    if(effective, coalesce(total, 0), 0) AS removed_rows,
    effective AND o.symbol IS NOT NULL AS overview_removed,
    (SELECT count(*) FROM bars ANTI JOIN asked USING (symbol, exchange, bar_interval)) AS rows_left,
    (SELECT count(*) FROM bar_overview ANTI JOIN asked USING (symbol, exchange, bar_interval))
        AS overviews_left
FROM asked
LEFT JOIN held USING (symbol, exchange, bar_interval)
LEFT JOIN bar_overview o USING (symbol, exchange, bar_interval)
