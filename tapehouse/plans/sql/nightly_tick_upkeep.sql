WITH facts AS (
    SELECT symbol, exchange, 'stored' AS fact FROM ticks
    UNION ALL SELECT symbol, exchange, 'added' FROM added_ticks
    UNION ALL SELECT symbol, exchange, 'listed' FROM accepted_ticks
    UNION ALL SELECT symbol, exchange, 'listed' FROM tick_overview
),
deleted AS (SELECT DISTINCT symbol, exchange, true AS gone FROM delete_requests WHERE kind = 'tick')
SELECT symbol, exchange, count(*) FILTER (fact = 'stored') AS rows_before,
    count(*) FILTER (fact = 'added') AS rows_added,
    count(*) FILTER (fact <> 'listed' AND gone) AS rows_removed,
    count(*) FILTER (fact <> 'listed' AND gone IS NULL) AS rows_after,
    bool_or(fact = 'listed' AND gone IS NULL) AS listed
FROM facts LEFT JOIN deleted USING (symbol, exchange) GROUP BY ALL
