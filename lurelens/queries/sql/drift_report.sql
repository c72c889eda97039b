SELECT cluster_id, coalesce(label, '?') AS label, train_n, new_n, drift_score, status
FROM period_drift LEFT JOIN cluster_map USING (cluster_id)
WHERE traffic_day IS NULL
