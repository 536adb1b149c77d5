WITH RECURSIVE evidence AS (
    SELECT DISTINCT * EXCLUDE (row_id, turnover, open_interest) FROM bars
    WHERE bar_interval = 'd' AND volume > 0 AND isfinite(COLUMNS('volume|price'))
),
links AS (
    SELECT exchange, a.symbol, b.symbol AS other
    FROM evidence a JOIN evidence b
        USING (exchange, datetime, volume, open_price, high_price, low_price, close_price)
    WHERE a.symbol <> b.symbol GROUP BY 1, 2, 3 HAVING count(DISTINCT datetime) >= 3
),
reached(exchange, origin, symbol) AS (
    SELECT exchange, symbol, symbol FROM bars WHERE bar_interval = 'd'
    UNION
    SELECT exchange, origin, other FROM reached JOIN links USING (exchange, symbol)
)
SELECT origin AS symbol, exchange, min(r.symbol) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.exchange = r.exchange AND l.symbol = origin) AS link_count
FROM reached r GROUP BY origin, exchange
