WITH moves AS (
    SELECT symbol, exchange, datetime,
        ln(price / lag(price) OVER (PARTITION BY symbol, exchange ORDER BY datetime)) AS log_return
    FROM positive_closes WHERE bar_interval = 'd' QUALIFY log_return IS NOT NULL
),
pairs AS (
    SELECT a.symbol, exchange, b.symbol AS peer_symbol, count(*) AS common_days,
        corr(a.log_return, b.log_return) AS correlation
    FROM moves a JOIN moves b USING (exchange, datetime)
    WHERE a.symbol <> b.symbol GROUP BY 1, 2, 3
    HAVING count(*) >= 20
        AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
)
SELECT symbol, exchange, (row_number() OVER (PARTITION BY symbol, exchange
        ORDER BY round(correlation, 6) DESC, peer_symbol))::INTEGER AS rank_no,
    peer_symbol, common_days, correlation
FROM pairs QUALIFY rank_no <= 3
