SELECT * REPLACE (overview_count::BIGINT AS overview_count)
FROM tick_overview
ANTI JOIN (FROM delete_requests WHERE kind = 'tick') asked USING (symbol, exchange)
