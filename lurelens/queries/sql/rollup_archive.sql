SELECT run_id, cluster_id, 'access_log' AS source, total_windows, noise_windows, noise_rate,
       summaries.avg_strength AS run_avg_strength, rollups.* EXCLUDE (run_id, cluster_id)
FROM run_rollups AS rollups JOIN run_summaries AS summaries USING (run_id)
