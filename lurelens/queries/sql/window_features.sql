SELECT client_ip, window_start,
       count(*) AS request_count,
       count(DISTINCT http_path) AS unique_paths,
       count(DISTINCT http_method) AS unique_methods,
       count(*) FILTER (status = 200) AS status_200,
       count(*) FILTER (status = 401) AS status_401,
       count(*) FILTER (status = 403) AS status_403,
       count(*) FILTER (status = 404) AS status_404,
       count(*) FILTER (status = 429) AS status_429,
       count(*) FILTER (status = 500) AS status_500,
       avg(response_size) AS avg_response_size,
       coalesce(stddev_samp(response_size), 0) AS std_response_size,
       count(*) FILTER (status IN (401, 403, 404)) / count(*) AS ratio_4xx,
       count(*) FILTER (status = 429) / count(*) AS ratio_429,
       count(*) FILTER (status = 500) / count(*) AS ratio_5xx,
       string_agg(http_path, ' ' ORDER BY ts, line_id) AS path_text,
       string_agg(user_agent, chr(10) ORDER BY ts, line_id) AS agent_text
FROM windowed_requests
GROUP BY client_ip, window_start
