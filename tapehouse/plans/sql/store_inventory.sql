SELECT (3 - grouping(s.kind) - grouping(s.exchange) - grouping(s.bar_interval))::INTEGER AS detail,
    coalesce(s.kind, '*') AS kind, coalesce(s.exchange, '*') AS exchange,
    coalesce(s.bar_interval, '*') AS bar_interval, count(*) AS series_count,
    count(DISTINCT (symbol, s.exchange)) AS instrument_count,
    sum(stored_rows)::BIGINT AS row_count, sum(priced_rows)::BIGINT AS priced_rows,
    max(stored_rows) AS largest_series, min(first_time) AS first_time, max(last_time) AS last_time
FROM stored_series s GROUP BY ROLLUP (s.kind, s.exchange, s.bar_interval) HAVING count(*) > 0
