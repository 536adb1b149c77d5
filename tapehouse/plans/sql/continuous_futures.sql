WITH months AS (
    SELECT *, symbol[:-5] AS product FROM positive_closes
    WHERE bar_interval = 'd' AND regexp_full_match(symbol, '[A-Za-z]+[0-9]{4}')
        AND isfinite(open_interest) AND open_interest > 0
),
most_held AS (
    SELECT * FROM months QUALIFY row_number() OVER (
        PARTITION BY exchange, product, datetime ORDER BY open_interest DESC, symbol) = 1
),
steps AS (
    SELECT *, lag(symbol) OVER (PARTITION BY exchange, product ORDER BY datetime) AS outgoing
    FROM most_held
)
SELECT s.exchange, s.product, s.datetime, s.symbol, s.close_price,
    coalesce(s.symbol <> outgoing, false) AS rolled,
    s.price * coalesce(product(s.price / m.price) OVER (PARTITION BY s.exchange, s.product
        ORDER BY s.datetime ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjusted_close
FROM steps s LEFT JOIN months m
    ON s.exchange = m.exchange AND s.datetime = m.datetime AND outgoing = m.symbol
