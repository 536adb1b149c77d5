WITH held AS (
    SELECT 'bars' AS table_name, 1 AS since, symbol, exchange, bar_interval FROM bars
    UNION ALL SELECT 'bar_overview', 1, symbol, exchange, bar_interval FROM bar_overview
    UNION ALL SELECT 'ticks', 2, symbol, exchange, '' FROM ticks
    UNION ALL SELECT 'tick_overview', 2, symbol, exchange, '' FROM tick_overview
),
opened AS (
    SELECT unnest([1, 2]) AS opening, *
    FROM (VALUES ('bars', 'bar_interval,exchange,symbol'), ('ticks', 'exchange,symbol'),
        ('bar_overview', ''), ('tick_overview', '')) t(table_name, partitioned_by)
)
SELECT opening, o.table_name, count(symbol) AS row_count,
    count(DISTINCT (symbol, exchange, bar_interval)) FILTER (symbol IS NOT NULL) AS series_count,
    min(symbol) AS least_symbol, partitioned_by
FROM opened o LEFT JOIN held h ON o.table_name = h.table_name AND since <= opening
GROUP BY ALL
