WITH newest AS (
    SELECT * EXCLUDE (batch_id, record_id) FROM accepted_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, bar_interval, datetime
        ORDER BY batch_id DESC, record_id DESC) = 1
)
SELECT n.*, if(row_id IS NULL, 'added', 'replaced') AS origin
FROM newest n LEFT JOIN first_bars USING (symbol, exchange, bar_interval, datetime)
UNION ALL BY NAME
SELECT * EXCLUDE (row_id), 'kept' AS origin
FROM first_bars
SEMI JOIN newest touched USING (symbol, exchange, bar_interval)
ANTI JOIN newest USING (symbol, exchange, bar_interval, datetime)
