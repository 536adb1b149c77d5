SELECT request_id, range_end AS as_of, row_id, datetime, last_price, bid_price_1, ask_price_1,
    epoch_us(range_end) - epoch_us(datetime) AS age_us
FROM requests r LEFT JOIN priced_ticks t
    ON r.symbol = t.symbol AND r.exchange = t.exchange AND datetime <= range_end
WHERE kind = 'tick'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY datetime DESC, row_id) = 1
