WITH expected AS (
    SELECT symbol, s.*
    FROM stored_series JOIN trading_sessions s USING (exchange)
    WHERE kind = 'tick' AND open_time < close_time
        AND open_time <= last_time AND close_time > first_time
),
steps AS (
    SELECT e.*, datetime, epoch_us(datetime) - epoch_us(lag(datetime, 1, open_time) OVER (
        PARTITION BY e.symbol, session_id ORDER BY datetime)) AS pause
    FROM expected e LEFT JOIN ticks t ON e.symbol = t.symbol AND e.exchange = t.exchange
        AND open_time <= datetime AND datetime < close_time
)
SELECT symbol, exchange, session_id, trading_day, count(DISTINCT datetime) AS tick_times,
    count(DISTINCT date_trunc('minute', datetime)) AS active_minutes,
    greatest(max(pause), min(epoch_us(close_time) - epoch_us(coalesce(datetime, open_time))))
        AS longest_silence_us
FROM steps GROUP BY ALL
