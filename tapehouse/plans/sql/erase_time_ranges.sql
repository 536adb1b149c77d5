WITH held AS (
    SELECT 'bar' AS kind, symbol, exchange, bar_interval, datetime, close_price AS price FROM bars
    UNION ALL SELECT 'tick', symbol, exchange, '', datetime, last_price FROM ticks
), listings AS (
    SELECT 'bar' AS kind, * FROM bar_overview
    UNION ALL BY NAME SELECT 'tick' AS kind, '' AS bar_interval, * FROM tick_overview
), judged AS (
    SELECT *, EXISTS (
        FROM load_requests r
        WHERE r.kind = h.kind AND r.symbol = h.symbol AND r.exchange = h.exchange
            AND (h.kind = 'tick' OR r.bar_interval = h.bar_interval)
            AND h.datetime + to_minutes(coalesce(utc_offset_minutes, 480) - 480)
                BETWEEN range_start AND range_end) AS erased
    FROM held h
), counted AS (
    SELECT kind, symbol, exchange, bar_interval, count(*) FILTER (erased) AS removed_rows,
        count(*) FILTER (NOT erased) AS rows_after, count(price) FILTER (NOT erased) AS priced,
        min(datetime) FILTER (NOT erased) AS first_time, max(datetime) FILTER (NOT erased) AS last_time
    FROM judged GROUP BY ALL
)
SELECT kind, symbol, exchange, bar_interval, removed_rows, rows_after,
    CASE WHEN removed_rows = 0 THEN overview_count WHEN rows_after > 0 THEN priced END
        AS overview_count,
    if(removed_rows = 0, start_time, first_time) AS start_time,
    if(removed_rows = 0, end_time, last_time) AS end_time
FROM counted LEFT JOIN listings USING (kind, symbol, exchange, bar_interval)
