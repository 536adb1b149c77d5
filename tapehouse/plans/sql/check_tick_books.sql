WITH present AS (
    SELECT row_id, symbol, exchange, datetime, COLUMNS('(bid|ask)_volume'),
        if(isfinite(COLUMNS('price|limit')), nullif(COLUMNS('price|limit'), 0), NULL)
    FROM ticks
),
faults AS (
    SELECT row_id, unnest([
        if(bid_price_1 IS NULL AND ask_price_1 IS NULL, 'no_book', NULL),
        if((bid_price_1 IS NULL) <> (ask_price_1 IS NULL), 'one_sided', NULL),
        if(bid_price_1 > ask_price_1, 'crossed', NULL),
        if(bid_price_1 = ask_price_1, 'locked', NULL),
        if(bid_price_2 >= bid_price_1 OR bid_price_3 >= bid_price_2 OR bid_price_4 >= bid_price_3
            OR bid_price_5 >= bid_price_4 OR ask_price_2 <= ask_price_1
            OR ask_price_3 <= ask_price_2 OR ask_price_4 <= ask_price_3
            OR ask_price_5 <= ask_price_4, 'unordered', NULL),
        if(bid_volume_1 < 0 OR bid_volume_2 < 0 OR bid_volume_3 < 0 OR bid_volume_4 < 0
            OR bid_volume_5 < 0 OR ask_volume_1 < 0 OR ask_volume_2 < 0 OR ask_volume_3 < 0
            OR ask_volume_4 < 0 OR ask_volume_5 < 0, 'negative_size', NULL),
        if(last_price > limit_up OR last_price < limit_down, 'outside_limits', NULL)
    ]) AS fault, symbol, exchange, datetime
    FROM present
)
SELECT * FROM faults WHERE fault IS NOT NULL
