WITH shifted AS (
    SELECT *, unnest(range(-12, 13)) AS shift
    FROM (SELECT DISTINCT symbol, exchange, datetime FROM bars WHERE bar_interval = '1m')
),
fits AS (
    SELECT symbol, exchange, shift, count(*) AS bar_times, count(*) FILTER (EXISTS (
        FROM trading_sessions s WHERE s.exchange = b.exchange
            AND open_time <= datetime + to_hours(shift) AND datetime + to_hours(shift) < close_time
    )) AS fit
    FROM shifted b GROUP BY symbol, exchange, shift
)
SELECT symbol, exchange, bar_times, max(fit) FILTER (shift = 0) AS fit_now, max(fit) AS fit_best,
    first(shift ORDER BY fit DESC, abs(shift), shift DESC)::INTEGER AS shift_hours
FROM fits GROUP BY ALL
