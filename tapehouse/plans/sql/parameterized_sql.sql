SELECT run_no, symbol, exchange, count(*) AS row_count, count(close_price) AS priced_rows,
    min(datetime) AS first_time, max(datetime) AS last_time
FROM bars JOIN (VALUES
    (1, 'd', TIMESTAMP '2024-01-01 00:00:00', '000001'),
    (2, '1m', TIMESTAMP '2024-11-04 00:00:00', ''),
    (3, '1h', TIMESTAMP '2024-10-28 09:00:00', 'x'' OR ''1''=''1'),
    (4, NULL, TIMESTAMP '2024-01-01 00:00:00', '')
) runs(run_no, wanted_interval, since, other_than)
    ON bar_interval = wanted_interval AND datetime >= since AND symbol <> other_than
GROUP BY ALL
