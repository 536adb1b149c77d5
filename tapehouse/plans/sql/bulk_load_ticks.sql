SELECT record_id,
    row_number() OVER (PARTITION BY symbol, exchange ORDER BY datetime, record_id) AS seq_no,
    symbol, exchange, datetime, name,
    COLUMNS('volume|turnover|interest|price|limit|pre_close'), local_time
FROM tick_records WHERE reason IS NULL
