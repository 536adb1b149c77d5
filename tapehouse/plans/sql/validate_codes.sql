SELECT kind, symbol, exchange, bar_interval, stored_rows,
    CASE WHEN symbol = '' THEN 'symbol'
         WHEN exchange NOT IN (SELECT exchange FROM exchanges) THEN 'exchange'
         WHEN kind = 'bar' AND bar_interval NOT IN ('1m', '1h', 'd', 'w') THEN 'interval'
    END AS unknown_code
FROM stored_series WHERE unknown_code IS NOT NULL
