WITH counted AS (
    SELECT symbol, exchange, bar_interval, count(close_price) AS priced FROM saved_bars GROUP BY ALL
)
SELECT symbol, exchange, bar_interval, priced AS overview_count,
    min(least(start_time, datetime)) AS start_time, max(greatest(end_time, datetime)) AS end_time
FROM accepted_bars
JOIN bar_overview USING (symbol, exchange, bar_interval)
JOIN counted USING (symbol, exchange, bar_interval)
GROUP BY ALL
