-- Views that several statements build on.
WITH
-- Feed records in storage time, without redelivered copies.
bar_records AS (
    SELECT DISTINCT ON (record_id)
        * REPLACE (make_timestamp(epoch_us(datetime)) + INTERVAL 8 HOUR AS datetime),
        CASE WHEN coalesce(symbol, '') = '' THEN 'symbol'
             WHEN (exchange IN (SELECT exchange FROM exchanges)) IS NOT TRUE THEN 'exchange'
             WHEN (bar_interval IN ('1m', '1h', 'd', 'w')) IS NOT TRUE THEN 'interval'
             WHEN datetime IS NULL THEN 'datetime' END AS reason
    FROM bar_feed
),
tick_records AS (
    SELECT DISTINCT ON (record_id)
        * REPLACE (make_timestamp(epoch_us(datetime)) + INTERVAL 8 HOUR AS datetime),
        CASE WHEN coalesce(symbol, '') = '' THEN 'symbol'
             WHEN (exchange IN (SELECT exchange FROM exchanges)) IS NOT TRUE THEN 'exchange'
             WHEN datetime IS NULL THEN 'datetime' END AS reason
    FROM tick_feed
),
keyed_tick_records AS (
    SELECT * FROM tick_records
    WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND datetime IS NOT NULL
),
-- The same records in the stored columns. A measure that overflows becomes infinite.
narrowed_bars AS (
    SELECT batch_id, record_id, symbol, exchange, datetime, bar_interval,
        coalesce(
            try_cast(COLUMNS('volume|turnover|interest|price') AS FLOAT),
            (COLUMNS('volume|turnover|interest|price') * 'inf'::DOUBLE)::FLOAT)
    FROM bar_records
),
narrowed_ticks AS (
    SELECT batch_id, record_id, symbol, exchange, datetime, name,
        coalesce(
            try_cast(COLUMNS('volume|turnover|interest|price|limit|pre_close') AS FLOAT),
            (COLUMNS('volume|turnover|interest|price|limit|pre_close') * 'inf'::DOUBLE)::FLOAT),
        local_time
    FROM tick_records
),
accepted_bars AS (
    SELECT * FROM narrowed_bars
    WHERE batch_id NOT IN (SELECT batch_id FROM bar_records WHERE reason IS NOT NULL)
),
accepted_ticks AS (
    SELECT * FROM narrowed_ticks
    WHERE batch_id NOT IN (SELECT batch_id FROM tick_records WHERE reason IS NOT NULL)
),
added_bars AS (
    SELECT * FROM accepted_bars ANTI JOIN bars USING (symbol, exchange, bar_interval, datetime)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, exchange, bar_interval, datetime ORDER BY batch_id, record_id) = 1
),
added_ticks AS (
    SELECT * FROM accepted_ticks ANTI JOIN ticks USING (symbol, exchange, datetime)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, exchange, datetime ORDER BY batch_id, record_id) = 1
),
saved_bars AS (
    SELECT * EXCLUDE (row_id) FROM bars
    UNION ALL BY NAME SELECT * EXCLUDE (batch_id, record_id) FROM added_bars
),
saved_ticks AS (
    SELECT * EXCLUDE (row_id) FROM ticks
    UNION ALL BY NAME SELECT * EXCLUDE (batch_id, record_id) FROM added_ticks
),
-- The earliest stored row of each key.
first_bars AS (
    SELECT * FROM bars
    WHERE row_id IN (SELECT min(row_id) FROM bars GROUP BY symbol, exchange, bar_interval, datetime)
),
positive_closes AS (
    SELECT *, close_price::DOUBLE AS price FROM first_bars
    WHERE isfinite(close_price) AND close_price > 0
),
priced_ticks AS (SELECT * FROM ticks WHERE isfinite(last_price) AND last_price <> 0),
stored_series AS (
    SELECT kind, symbol, exchange, bar_interval, count(*) AS stored_rows,
        count(price) AS priced_rows, min(datetime) AS first_time, max(datetime) AS last_time
    FROM (
        SELECT 'bar' AS kind, symbol, exchange, bar_interval, datetime, close_price AS price
        FROM bars
        UNION ALL SELECT 'tick', symbol, exchange, '', datetime, last_price FROM ticks
    )
    GROUP BY ALL
),
listed_series AS (
    SELECT * REPLACE (overview_count::BIGINT AS overview_count), true AS listed
    FROM (
        SELECT 'bar' AS kind, * FROM bar_overview
        UNION ALL BY NAME SELECT 'tick' AS kind, '' AS bar_interval, * FROM tick_overview
    )
),
requests AS (
    SELECT * EXCLUDE (utc_offset_minutes) REPLACE (
        range_start + to_minutes(480 - coalesce(utc_offset_minutes, 480)) AS range_start,
        range_end + to_minutes(480 - coalesce(utc_offset_minutes, 480)) AS range_end)
    FROM load_requests
),
listed_requests AS (
    SELECT r.*, o.listed IS TRUE AS listed, o.overview_count, o.start_time, o.end_time
    FROM requests r LEFT JOIN listed_series o
        ON r.kind = o.kind AND r.symbol = o.symbol AND r.exchange = o.exchange
        AND if(r.kind = 'tick', '', r.bar_interval) = o.bar_interval
),
trading_minutes AS (
    SELECT DISTINCT exchange, datetime
    FROM (
        SELECT *, unnest(range(date_trunc('minute', open_time), close_time, INTERVAL 1 MINUTE))
            AS datetime
        FROM trading_sessions
    )
    WHERE datetime >= open_time
)
