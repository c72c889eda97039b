SELECT client_ip, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       count(request_line) AS request_count,
       count(DISTINCT http_path) AS unique_paths,
       count(DISTINCT http_method) AS unique_methods,
       count(*) FILTER (status BETWEEN 200 AND 299) AS status_2xx,
       count(*) FILTER (status BETWEEN 300 AND 399) AS status_3xx,
       count(*) FILTER (status BETWEEN 400 AND 499) AS status_4xx,
       count(*) FILTER (status BETWEEN 500 AND 599) AS status_5xx,
       count(*) FILTER (status = 401) AS status_401,
       count(*) FILTER (status = 403) AS status_403,
       count(*) FILTER (status = 404) AS status_404,
       count(*) FILTER (status = 429) AS status_429,
       avg(response_size) AS avg_response_size,
       coalesce(stddev_samp(response_size), 0) AS std_response_size,
       status_4xx / greatest(request_count, 1) AS ratio_4xx,
       status_429 / greatest(request_count, 1) AS ratio_429,
       string_agg(http_path, ' ' ORDER BY ts, row_id) AS path_text,
       string_agg(http_method, ' ' ORDER BY ts, row_id) AS method_text,
       string_agg(user_agent, chr(10) ORDER BY ts, row_id) AS agent_text
FROM csv_requests
GROUP BY client_ip, window_start
