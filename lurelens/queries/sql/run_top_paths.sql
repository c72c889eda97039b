SELECT run_id, cluster_id, http_path, count(*) AS hits,
       row_number() OVER (PARTITION BY run_id, cluster_id ORDER BY count(*) DESC, http_path) AS path_rank
FROM windowed_requests JOIN predictions USING (client_ip, window_start)
GROUP BY run_id, cluster_id, http_path
QUALIFY path_rank <= 10
