SELECT record_id, epoch_us(datetime) AS epoch_us, timezone('Etc/GMT-8', datetime) AS datetime
FROM tick_feed
