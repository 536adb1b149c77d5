WITH held AS (
    FROM first_bars UNPIVOT INCLUDE NULLS
        (stored_value FOR measure_name IN (COLUMNS('volume|turnover|interest|price')))
),
offered AS (
    FROM narrowed_bars UNPIVOT INCLUDE NULLS
        (offered_value FOR measure_name IN (COLUMNS('volume|turnover|interest|price')))
)
SELECT record_id, measure_name, row_id, symbol, exchange, bar_interval, datetime,
    stored_value, offered_value
FROM offered JOIN held USING (symbol, exchange, bar_interval, datetime, measure_name)
WHERE stored_value IS DISTINCT FROM offered_value
