SELECT cluster_id, http_path, count(*) AS hits,
       (sum(count(*)) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_requests,
       (row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, http_path))::INTEGER AS path_rank
FROM windowed_requests JOIN training_windows USING (client_ip, window_start)
GROUP BY cluster_id, http_path
