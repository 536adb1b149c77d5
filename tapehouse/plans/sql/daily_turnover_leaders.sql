SELECT exchange, datetime::DATE AS trade_date,
    (row_number() OVER (market_day ORDER BY turnover DESC, symbol))::INTEGER AS rank_no,
    symbol, turnover, turnover / sum(turnover::DOUBLE) OVER market_day AS turnover_share
FROM first_bars
WHERE bar_interval = 'd' AND datetime = date_trunc('day', datetime)
    AND isfinite(turnover) AND turnover > 0
WINDOW market_day AS (PARTITION BY exchange, datetime)
QUALIFY rank_no <= 10
