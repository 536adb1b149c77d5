SELECT symbol, exchange, datetime, record_id, last_price, volume, open_interest,
    bid_price_1, ask_price_1, bid_volume_1, ask_volume_1
FROM keyed_tick_records
QUALIFY row_number() OVER (
    PARTITION BY symbol, exchange ORDER BY datetime DESC, batch_id, record_id) = 1
