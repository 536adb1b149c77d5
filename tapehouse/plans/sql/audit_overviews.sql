SELECT kind, symbol, exchange, bar_interval,
    CASE WHEN listed IS NULL THEN 'missing'
         WHEN stored_rows IS NULL THEN 'orphan'
         WHEN start_time IS DISTINCT FROM first_time OR end_time IS DISTINCT FROM last_time
             THEN 'span'
         WHEN overview_count IS NULL OR overview_count NOT IN (priced_rows, stored_rows)
             THEN 'count'
         ELSE 'ok' END AS status,
    overview_count, start_time, end_time, coalesce(stored_rows, 0) AS stored_rows,
    coalesce(priced_rows, 0) AS priced_rows, first_time, last_time
FROM stored_series FULL JOIN listed_series USING (kind, symbol, exchange, bar_interval)
