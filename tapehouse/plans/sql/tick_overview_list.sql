SELECT * REPLACE (overview_count::BIGINT AS overview_count),
    CASE WHEN symbol = '' THEN 'symbol'
         WHEN exchange NOT IN (SELECT exchange FROM exchanges) THEN 'exchange' END AS unknown_code
FROM tick_overview
