SELECT symbol, exchange, bar_interval, overview_count::BIGINT AS overview_count,
    start_time, end_time, o.symbol IS NOT NULL AS listed
FROM (SELECT DISTINCT symbol, exchange, bar_interval FROM bar_feed
    WHERE COLUMNS('^(symbol|exchange|bar_interval)$') IS NOT NULL) offered
LEFT JOIN bar_overview o USING (symbol, exchange, bar_interval)
