-- The archive's listing without the locations, which hold the time of writing.
SELECT run_id,
       count(DISTINCT client_ip) AS windows,
       count(DISTINCT client_ip) FILTER (cluster_id = -1) AS noise_windows,
       count(*) AS requests,
       count(DISTINCT http_path) AS distinct_paths,
       count(DISTINCT user_agent) AS distinct_agents,
       lag(run_id) OVER (ORDER BY run_id) AS previous_run,
       date_diff('second', lag(window_start) OVER (ORDER BY run_id), window_start) // 300 - 1 AS idle_slots
FROM predictions JOIN windowed_requests USING (client_ip, window_start)
GROUP BY run_id, window_start
