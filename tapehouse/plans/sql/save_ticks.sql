SELECT * FROM saved_ticks
