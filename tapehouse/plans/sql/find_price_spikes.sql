WITH compared AS (
    SELECT row_id, symbol, exchange, datetime, last_price, list_sort(list(last_price) OVER (
        PARTITION BY symbol, exchange ORDER BY datetime, row_id
        ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)) AS around
    FROM priced_ticks WHERE last_price > 0
)
SELECT * EXCLUDE (around), around[3] AS local_median
FROM compared
WHERE len(around) = 5 AND 10 * abs(last_price::DOUBLE - around[3]::DOUBLE) > around[3]::DOUBLE
