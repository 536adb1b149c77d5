WITH compared AS (
    SELECT symbol, exchange, batch_id, datetime,
        min(datetime) OVER earlier AS earliest, max(datetime) OVER earlier AS latest
    FROM keyed_tick_records
    WINDOW earlier AS (PARTITION BY symbol, exchange ORDER BY batch_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT symbol, exchange, count(*) AS record_count, count(DISTINCT batch_id) AS batch_count,
    count(*) FILTER (datetime < latest) AS late_records,
    count(*) FILTER (datetime < earliest) AS backfill_records,
    greatest(max(epoch_us(latest) - epoch_us(datetime)), 0) AS max_lateness_us
FROM compared GROUP BY ALL
