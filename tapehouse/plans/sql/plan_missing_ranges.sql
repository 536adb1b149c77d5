WITH asked AS (
    SELECT * FROM listed_requests WHERE kind IN ('bar', 'tick') AND range_start <= range_end
)
SELECT request_id, 'all' AS side, range_start AS fetch_start, range_end AS fetch_end
FROM asked WHERE (start_time <= end_time) IS NOT TRUE
UNION ALL
SELECT request_id, 'before', range_start, least(range_end, start_time)
FROM asked WHERE start_time <= end_time AND range_start < start_time
UNION ALL
SELECT request_id, 'after', greatest(range_start, end_time), range_end
FROM asked WHERE start_time <= end_time AND range_end > end_time
