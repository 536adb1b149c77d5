WITH stamps AS (SELECT DISTINCT symbol, exchange, datetime FROM keyed_tick_records),
marked AS (
    SELECT *, datetime > lag(datetime) OVER (PARTITION BY symbol, exchange ORDER BY datetime)
        + INTERVAL 300 SECOND AS after_pause
    FROM stamps
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY symbol, exchange ORDER BY datetime)
        AS run
    FROM marked
)
SELECT symbol, exchange, min(datetime) AS run_start, max(datetime) AS run_end,
    count(*) AS tick_times
FROM numbered GROUP BY symbol, exchange, run
