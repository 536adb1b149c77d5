WITH spellings AS (
    SELECT symbol, exchange, bar_interval, count(*) AS rows_before,
        translate(trim(symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS folded
    FROM bars GROUP BY symbol, exchange, bar_interval
),
members AS (
    SELECT *, first_value(symbol) OVER (
        PARTITION BY folded, exchange, bar_interval ORDER BY rows_before DESC, symbol
    ) AS target_symbol
    FROM spellings QUALIFY count(*) OVER (PARTITION BY folded, exchange, bar_interval) > 1
),
contest AS (
    SELECT *, row_number() OVER (PARTITION BY folded, exchange, bar_interval, datetime
        ORDER BY symbol <> target_symbol, row_id) = 1 AS won
    FROM bars JOIN members USING (symbol, exchange, bar_interval)
),
tallied AS (
    SELECT symbol, exchange, bar_interval, target_symbol, rows_before,
        count(*) FILTER (won) AS rows_kept
    FROM contest GROUP BY ALL
)
SELECT *, if(symbol = target_symbol,
    sum(rows_kept) OVER (PARTITION BY target_symbol, exchange, bar_interval), 0)::BIGINT
    AS rows_after
FROM tallied
