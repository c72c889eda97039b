SELECT cluster_id, path_rank, http_path, hits, cluster_requests, 100 * hits / cluster_requests AS pct
FROM cluster_path_hits
WHERE path_rank <= 10 AND cluster_id != -1
