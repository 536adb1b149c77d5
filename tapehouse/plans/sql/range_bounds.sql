SELECT * FROM requests
