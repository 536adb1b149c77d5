SELECT row_id, datetime, epoch_us(datetime - INTERVAL 8 HOUR) AS epoch_us FROM ticks
