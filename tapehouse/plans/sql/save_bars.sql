SELECT * FROM saved_bars
