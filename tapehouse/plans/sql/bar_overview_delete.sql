SELECT * REPLACE (overview_count::BIGINT AS overview_count)
FROM bar_overview
ANTI JOIN (FROM delete_requests WHERE kind = 'bar') asked USING (symbol, exchange, bar_interval)
