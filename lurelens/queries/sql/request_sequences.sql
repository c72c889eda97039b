SELECT client_ip, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       count(request_line) AS request_count,
       count(DISTINCT request_line) AS unique_requests,
       count(DISTINCT status) AS unique_status_codes,
       count(*) FILTER (status = 200) AS status_200,
       count(*) FILTER (status = 301) AS status_301,
       count(*) FILTER (status = 401) AS status_401,
       count(*) FILTER (status = 403) AS status_403,
       count(*) FILTER (status = 404) AS status_404,
       count(*) FILTER (status = 429) AS status_429,
       avg(response_size) AS avg_response_size,
       stddev_samp(response_size) AS std_response_size,
       coalesce(string_agg(request_line, ' ' ORDER BY ts, row_id), '') AS request_text,
       string_agg(status::VARCHAR, ' ' ORDER BY ts, row_id) AS status_text
FROM csv_requests
GROUP BY client_ip, window_start
