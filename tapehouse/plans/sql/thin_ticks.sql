WITH RECURSIVE numbered AS (
    SELECT row_id, symbol, exchange, datetime, last_price,
        row_number() OVER (ORDER BY symbol, exchange, datetime, row_id) AS n,
        (datetime < lag(datetime) OVER (PARTITION BY symbol, exchange ORDER BY datetime, row_id)
            + INTERVAL 60 SECOND) IS NOT TRUE AS after_silence
    FROM priced_ticks
),
-- A tick after a minute of silence is always kept, so a walk can start at each of these.
walk(n, kept) AS (
    SELECT n, {row_id: row_id, stamp: datetime, price: last_price::DOUBLE}
    FROM numbered WHERE after_silence
    UNION ALL
    SELECT t.n, if(datetime >= kept.stamp + INTERVAL 60 SECOND
            OR 1000 * abs(last_price::DOUBLE - kept.price) >= abs(kept.price),
        {row_id: row_id, stamp: datetime, price: last_price::DOUBLE}, kept)
    FROM walk JOIN numbered t ON t.n = walk.n + 1 AND NOT after_silence
)
SELECT row_id, symbol, exchange, datetime, last_price, count(*) AS stands_for
FROM walk JOIN numbered ON row_id = kept.row_id GROUP BY ALL
