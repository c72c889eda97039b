WITH totals AS (
    SELECT run_id, cluster_id, count(*) AS windows, avg(cluster_strength) AS avg_strength,
           sum(COLUMNS('status_\d+'))::BIGINT
    FROM predictions JOIN window_features USING (client_ip, window_start)
    GROUP BY run_id, cluster_id
), paths AS (
    SELECT run_id, cluster_id, string_agg(http_path || '=' || hits, ' ' ORDER BY path_rank) AS top_paths
    FROM run_top_paths
    GROUP BY run_id, cluster_id
)
SELECT run_id, cluster_id, cluster_label, severity, coalesce(array_to_string(hints, ', '), '') AS patterns,
       totals.* EXCLUDE (run_id, cluster_id), top_paths
FROM totals JOIN paths USING (run_id, cluster_id) JOIN cluster_entries USING (cluster_id)
