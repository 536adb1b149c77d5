SELECT * EXCLUDE (row_id) FROM first_bars
