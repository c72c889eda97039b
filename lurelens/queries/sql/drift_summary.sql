SELECT sum(train_n)::BIGINT AS train_windows, sum(new_n)::BIGINT AS new_windows,
       sum(train_n) FILTER (cluster_id = -1) / greatest(train_windows, 1) AS train_noise_rate,
       sum(new_n) FILTER (cluster_id = -1) / greatest(new_windows, 1) AS new_noise_rate,
       coalesce(string_agg(cluster_id, ',' ORDER BY cluster_id) FILTER (status = 'HIGH'), '') AS high_drift_clusters,
       coalesce(string_agg(cluster_id, ',' ORDER BY cluster_id) FILTER (status = 'MED'), '') AS medium_drift_clusters,
       coalesce(string_agg(cluster_id, ',' ORDER BY cluster_id) FILTER (status = 'LOW'), '') AS stable_clusters,
       coalesce(string_agg(cluster_id, ',' ORDER BY cluster_id) FILTER (status = 'absent'), '') AS absent_clusters
FROM drift_report
