SELECT n.* RENAME (record_id AS row_id) FROM narrowed_bars n JOIN bar_feed USING (record_id)
