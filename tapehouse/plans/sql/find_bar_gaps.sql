WITH grid AS (
    SELECT symbol, exchange, bar_interval, datetime,
        row_number() OVER (PARTITION BY symbol, exchange ORDER BY datetime) AS minute_no
    FROM stored_series JOIN trading_minutes USING (exchange)
    WHERE bar_interval = '1m' AND datetime BETWEEN first_time AND last_time
),
missing AS (
    SELECT *, minute_no - row_number() OVER (PARTITION BY symbol, exchange ORDER BY datetime) AS run
    FROM grid ANTI JOIN bars USING (symbol, exchange, bar_interval, datetime)
)
SELECT symbol, exchange, min(datetime) AS gap_start, max(datetime) AS gap_end,
    count(*) AS missing_bars
FROM missing GROUP BY symbol, exchange, run
