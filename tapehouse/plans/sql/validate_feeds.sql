SELECT kind, record_id, batch_id, reason,
    CASE reason WHEN 'symbol' THEN symbol WHEN 'exchange' THEN exchange
        WHEN 'interval' THEN bar_interval END AS bad_value,
    count(*) OVER (PARTITION BY kind, batch_id) AS batch_records
FROM (
    SELECT 'bar' AS kind, * FROM bar_records
    UNION ALL BY NAME SELECT 'tick' AS kind, * FROM tick_records
)
QUALIFY reason IS NOT NULL
