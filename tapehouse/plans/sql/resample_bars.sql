SELECT symbol, exchange,
    date_trunc(if(b.bar_interval = '1m', 'hour', 'week'), b.datetime)::TIMESTAMP AS datetime,
    if(b.bar_interval = '1m', '1h', 'w') AS bar_interval,
    (sum(volume::DOUBLE) FILTER (isfinite(volume)))::FLOAT AS volume,
    (sum(turnover::DOUBLE) FILTER (isfinite(turnover)))::FLOAT AS turnover,
    last(open_interest ORDER BY b.datetime) AS open_interest,
    first(open_price ORDER BY b.datetime) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY b.datetime) AS close_price, count(*) AS source_bars
FROM first_bars b WHERE b.bar_interval IN ('1m', 'd') AND isfinite(COLUMNS('price'))
GROUP BY 1, 2, 3, 4
