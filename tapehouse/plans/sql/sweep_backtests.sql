WITH usable AS (
    SELECT * FROM (
        SELECT * FROM bars QUALIFY row_number() OVER (
            PARTITION BY symbol, exchange, bar_interval, datetime ORDER BY row_id) = 1)
    WHERE isfinite(open_price) AND open_price <> 0 AND isfinite(close_price) AND close_price <> 0
), signalled AS (
    SELECT *, CASE WHEN count(*) OVER earlier < lookback THEN NULL
                   WHEN close_price > max(close_price) OVER earlier THEN 1
                   WHEN close_price < min(close_price) OVER earlier THEN -1 END AS signal
    FROM (SELECT *, unnest([10, 20, 40, 80]) AS lookback FROM usable)
    WINDOW earlier AS (PARTITION BY symbol, exchange, bar_interval, lookback ORDER BY datetime
                       ROWS BETWEEN lookback PRECEDING AND 1 PRECEDING)
), positioned AS (
    SELECT *, coalesce(last_value(signal IGNORE NULLS) OVER (
        PARTITION BY symbol, exchange, bar_interval, lookback ORDER BY datetime
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held
    FROM signalled
), trades AS (
    SELECT *, held - lag(held, 1, 0) OVER run AS units, abs(units * open_price::DOUBLE) * 2e-4 AS fee
    FROM positioned
    WINDOW run AS (PARTITION BY symbol, exchange, bar_interval, lookback ORDER BY datetime)
), valued AS (
    SELECT *, sum(-units * open_price::DOUBLE - fee) OVER run + held * close_price::DOUBLE AS equity
    FROM trades
    WINDOW run AS (PARTITION BY symbol, exchange, bar_interval, lookback ORDER BY datetime)
), fallen AS (
    SELECT *, greatest(max(equity) OVER run, 0) - equity AS drawdown
    FROM valued
    WINDOW run AS (PARTITION BY symbol, exchange, bar_interval, lookback ORDER BY datetime)
)
SELECT symbol, exchange, bar_interval, lookback, count(*) FILTER (units <> 0) AS fill_count,
    arg_max(held, datetime) AS final_position, sum(fee) AS fees,
    arg_max(equity, datetime) AS net_profit, max(drawdown) AS max_drawdown
FROM fallen
GROUP BY ALL
