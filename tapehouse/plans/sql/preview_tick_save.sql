WITH classed AS (
    SELECT symbol, exchange, datetime,
        CASE WHEN record_id NOT IN (SELECT record_id FROM accepted_ticks) THEN 'refused'
             WHEN record_id IN (SELECT record_id FROM added_ticks) THEN 'insert'
             WHEN EXISTS (FROM ticks t WHERE t.symbol = r.symbol AND t.exchange = r.exchange
                 AND t.datetime = r.datetime) THEN 'stored'
             ELSE 'repeat' END AS outcome
    FROM tick_records r WHERE symbol IS NOT NULL AND exchange IS NOT NULL
)
SELECT symbol, exchange, count(*) AS received,
    count(*) FILTER (outcome = 'refused') AS refused,
    count(*) FILTER (outcome = 'stored') AS already_stored,
    count(*) FILTER (outcome = 'insert') AS to_insert,
    count(*) FILTER (outcome = 'repeat') AS repeats,
    min(datetime) FILTER (outcome = 'insert') AS first_new,
    max(datetime) FILTER (outcome = 'insert') AS last_new,
    NOT EXISTS (FROM ticks t WHERE t.symbol = c.symbol AND t.exchange = c.exchange) AS new_series
FROM classed c GROUP BY symbol, exchange
