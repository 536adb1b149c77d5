SELECT * RENAME (record_id AS row_id) FROM added_bars
