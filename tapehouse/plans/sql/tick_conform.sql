SELECT n.* RENAME (record_id AS row_id) FROM narrowed_ticks n JOIN tick_feed USING (record_id)
