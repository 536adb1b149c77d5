SELECT * FROM ticks
