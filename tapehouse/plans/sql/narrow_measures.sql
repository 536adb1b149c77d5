SELECT *
FROM (SELECT record_id, COLUMNS('.*(volume|turnover|interest|price)') AS 'offered_\0' FROM bar_feed)
JOIN (SELECT record_id, COLUMNS('volume|turnover|interest|price') FROM narrowed_bars)
    USING (record_id)
