WITH offered AS (
    SELECT symbol, exchange, count(DISTINCT batch_id) AS batches,
        count(DISTINCT datetime) AS times, min(datetime) AS earliest, max(datetime) AS latest
    FROM accepted_ticks GROUP BY ALL
),
counted AS (SELECT symbol, exchange, count(last_price) AS priced FROM saved_ticks GROUP BY ALL)
SELECT symbol, exchange,
    CASE WHEN batches IS NULL THEN overview_count
         WHEN batches = 1 AND o.symbol IS NULL THEN times
         ELSE priced END AS overview_count,
    least(start_time, earliest) AS start_time, greatest(end_time, latest) AS end_time
FROM (SELECT * FROM offered JOIN counted USING (symbol, exchange)) saved
FULL JOIN tick_overview o USING (symbol, exchange)
