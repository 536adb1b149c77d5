SELECT row_number() OVER (ORDER BY known_at, kind, row_id) AS seq_no, *
FROM (
    SELECT datetime + to_minutes(CASE bar_interval
            WHEN '1m' THEN 1 WHEN '1h' THEN 60 WHEN 'd' THEN 1440 ELSE 10080 END) AS known_at,
        'bar' AS kind, row_id, symbol, exchange, close_price AS price
    FROM first_bars WHERE bar_interval IN ('1m', '1h', 'd', 'w')
    UNION ALL
    SELECT datetime, 'tick', row_id, symbol, exchange, last_price
    FROM ticks WHERE row_id IN (SELECT min(row_id) FROM ticks GROUP BY symbol, exchange, datetime)
)
