WITH sided AS (
    SELECT *, CASE last_price WHEN limit_up THEN 'up' WHEN limit_down THEN 'down' END AS side
    FROM priced_ticks
),
marked AS (
    SELECT *, (side = lag(side) OVER series AND last_price = lag(last_price) OVER series
        AND datetime <= lag(datetime) OVER series + INTERVAL 300 SECOND) IS NOT TRUE AS breaks
    FROM sided WINDOW series AS (PARTITION BY symbol, exchange ORDER BY datetime, row_id)
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (
        PARTITION BY symbol, exchange ORDER BY datetime, row_id) AS run
    FROM marked
)
SELECT first(row_id ORDER BY datetime, row_id) AS first_row_id, symbol, exchange, side,
    min(datetime) AS start_time, max(datetime) AS end_time, last_price AS limit_price,
    count(*) AS tick_count
FROM numbered WHERE side IS NOT NULL GROUP BY symbol, exchange, run, side, last_price
