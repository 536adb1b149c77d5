SELECT * REPLACE (overview_count::BIGINT AS overview_count),
    CASE WHEN symbol = '' THEN 'symbol'
         WHEN exchange NOT IN (SELECT exchange FROM exchanges) THEN 'exchange'
         WHEN bar_interval NOT IN ('1m', '1h', 'd', 'w') THEN 'interval' END AS unknown_code
FROM bar_overview
