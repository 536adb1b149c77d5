WITH asked AS (
    SELECT request_id, symbol, exchange,
        request_id = min(request_id) OVER (PARTITION BY symbol, exchange) AS effective
    FROM delete_requests WHERE kind = 'tick'
),
held AS (
    SELECT symbol, exchange, count(last_price) AS priced, count(*) AS total FROM ticks GROUP BY ALL
)
SELECT request_id, symbol, exchange,
    if(effective, coalesce(priced, 0), 0) AS deleted_count,
    if(effective, coalesce(total, 0), 0) AS removed_rows,
    effective AND o.symbol IS NOT NULL AS overview_removed,
    (SELECT count(*) FROM ticks ANTI JOIN asked USING (symbol, exchange)) AS rows_left,
    (SELECT count(*) FROM tick_overview ANTI JOIN asked USING (symbol, exchange))
        AS overviews_left
FROM asked
LEFT JOIN held USING (symbol, exchange)
LEFT JOIN tick_overview o USING (symbol, exchange)
