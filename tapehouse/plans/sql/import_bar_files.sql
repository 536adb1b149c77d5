WITH split AS (
    SELECT line_id, string_split(if(ends_with(line, chr(13)), line[:-2], line), ',') AS f
    FROM bar_file_lines
),
checked AS (
    SELECT line_id, f, f[1] AS symbol, f[2] AS exchange, f[4] AS bar_interval, time_zone,
        try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS stamp,
        CASE WHEN f = [''] OR f[1] = 'symbol' THEN 'skipped'
             WHEN len(f) <> 11 OR year(stamp) NOT BETWEEN 1 AND 9999
                 OR strftime(stamp, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[3]
                 OR NOT regexp_full_match(array_to_string(f[5:], ',') || ',',
                     '(([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)?,){7}') THEN 'malformed'
             WHEN f[1] = '' OR time_zone IS NULL OR f[4] NOT IN ('1m', '1h', 'd', 'w')
                 THEN 'invalid' END AS problem
    FROM split LEFT JOIN exchanges e ON f[2] = e.exchange
),
-- The offset of a day earlier applies, unless it does not fit the time and the current one does.
instants AS (
    SELECT *, timezone(time_zone, stamp - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS by_old_offset,
        timezone(time_zone, stamp) AS by_new_offset
    FROM checked WHERE problem IS NULL
),
converted AS (
    SELECT *, make_timestamp(epoch_us(if(
        timezone(time_zone, by_old_offset) <> stamp AND timezone(time_zone, by_new_offset) = stamp,
        by_new_offset, by_old_offset))) + INTERVAL 8 HOUR AS datetime,
        [coalesce(try_cast(x AS FLOAT), (try_cast(x AS DOUBLE) * 'inf'::DOUBLE)::FLOAT)
            FOR x IN f[5:]] AS m
    FROM instants
),
imported AS (
    SELECT line_id, symbol, exchange, datetime, bar_interval, m[1] AS volume, m[2] AS turnover,
        m[3] AS open_interest, m[4] AS open_price, m[5] AS high_price, m[6] AS low_price,
        m[7] AS close_price
    FROM converted ANTI JOIN bars USING (symbol, exchange, bar_interval, datetime)
    QUALIFY line_id = min(line_id) OVER (PARTITION BY symbol, exchange, bar_interval, datetime)
)
SELECT line_id, coalesce(problem, if(i.symbol IS NULL, 'present', 'imported')) AS status,
    i.* EXCLUDE (line_id)
FROM checked LEFT JOIN imported i USING (line_id)
