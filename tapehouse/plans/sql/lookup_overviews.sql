SELECT request_id, listed, overview_count, start_time, end_time FROM listed_requests
