WITH versions AS (
    SELECT symbol, exchange, datetime, COLUMNS('volume|turnover|interest|price|limit|pre_close'),
        count(*) AS records
    FROM keyed_tick_records GROUP BY ALL
),
times AS (
    SELECT symbol, exchange, datetime, sum(records) AS records, count(*) AS versions
    FROM versions GROUP BY ALL
)
SELECT symbol, exchange, sum(records)::BIGINT AS record_count, count(*) AS distinct_times,
    count(*) FILTER (versions > 1) AS colliding_times, sum(versions - 1)::BIGINT AS lost_versions,
    sum(records - versions)::BIGINT AS harmless_repeats, max(versions) AS most_versions
FROM times GROUP BY ALL
