WITH moved AS (
    SELECT * REPLACE (if(bar_interval IN ('d', 'w'), datetime,
        timezone('America/New_York', timezone('UTC', datetime - INTERVAL 8 HOUR))) AS datetime),
        datetime AS old_datetime
    FROM bars
)
SELECT * EXCLUDE (row_id), count(*) OVER new_key AS source_rows
FROM moved WINDOW new_key AS (PARTITION BY symbol, exchange, bar_interval, datetime)
QUALIFY row_number() OVER (new_key ORDER BY old_datetime, row_id) = 1
