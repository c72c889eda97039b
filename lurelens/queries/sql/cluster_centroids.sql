SELECT cluster_id, idx, block, feature, windows, sum(weight) / windows AS weight
FROM feature_vectors
JOIN training_windows USING (client_ip, window_start)
JOIN cluster_profiles USING (cluster_id)
WHERE cluster_id != -1
GROUP BY cluster_id, idx, block, feature, windows
