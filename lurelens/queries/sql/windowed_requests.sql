SELECT *, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start FROM access_requests
