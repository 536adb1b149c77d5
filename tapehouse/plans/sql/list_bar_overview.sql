WITH offered AS (
    SELECT symbol, exchange, bar_interval, count(DISTINCT batch_id) AS batches,
        count(DISTINCT datetime) AS times, min(datetime) AS earliest, max(datetime) AS latest
    FROM accepted_bars GROUP BY ALL
),
counted AS (
    SELECT symbol, exchange, bar_interval, count(close_price) AS priced FROM saved_bars GROUP BY ALL
)
SELECT symbol, exchange, bar_interval,
    CASE WHEN batches IS NULL THEN overview_count
         WHEN batches = 1 AND o.symbol IS NULL THEN times
         ELSE priced END AS overview_count,
    least(start_time, earliest) AS start_time, greatest(end_time, latest) AS end_time
FROM (SELECT * FROM offered JOIN counted USING (symbol, exchange, bar_interval)) saved
FULL JOIN bar_overview o USING (symbol, exchange, bar_interval)
