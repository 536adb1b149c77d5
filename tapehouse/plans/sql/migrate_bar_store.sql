WITH source AS (
    SELECT symbol, exchange, bar_interval, datetime, o.symbol IS NOT NULL AS listed,
        if(listed AND (datetime < start_time OR datetime > end_time) IS NOT TRUE, datetime, NULL)
            AS loaded
    FROM bars FULL JOIN bar_overview o USING (symbol, exchange, bar_interval)
)
SELECT symbol, exchange, bar_interval, listed, count(DISTINCT loaded) AS copied_rows,
    count(loaded) - count(DISTINCT loaded) AS repeats_dropped,
    count(datetime) - count(loaded) AS left_behind,
    min(loaded) AS first_time, max(loaded) AS last_time
FROM source GROUP BY ALL
