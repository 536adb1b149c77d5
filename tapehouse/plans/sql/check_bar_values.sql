WITH checked AS (
    SELECT *, (isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price)
        AND isfinite(close_price)) IS TRUE AS priced
    FROM bars
),
faults AS (
    SELECT row_id, unnest([
        if(NOT priced, 'missing_price', NULL),
        if(priced AND (high_price < greatest(open_price, low_price, close_price)
            OR low_price > least(open_price, high_price, close_price)), 'bad_range', NULL),
        if(volume < 0 OR turnover < 0 OR open_interest < 0, 'negative_amount', NULL),
        if(datetime <> date_trunc(CASE bar_interval WHEN '1m' THEN 'minute' WHEN '1h' THEN 'hour'
            WHEN 'd' THEN 'day' WHEN 'w' THEN 'week' END, datetime), 'off_grid', NULL),
        if(row_id NOT IN (SELECT row_id FROM first_bars), 'repeated_key', NULL)
    ]) AS fault, symbol, exchange, bar_interval, datetime
    FROM checked
)
SELECT * FROM faults WHERE fault IS NOT NULL
