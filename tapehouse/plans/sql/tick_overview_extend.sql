WITH counted AS (
    SELECT symbol, exchange, count(last_price) AS priced FROM saved_ticks GROUP BY ALL
)
SELECT symbol, exchange, priced AS overview_count,
    min(least(start_time, datetime)) AS start_time, max(greatest(end_time, datetime)) AS end_time
FROM accepted_ticks
JOIN tick_overview USING (symbol, exchange)
JOIN counted USING (symbol, exchange)
GROUP BY ALL
