SELECT client_ip, window_start, request_count, cluster_id, cluster_label, label_conf, secondary_labels, severity
FROM training_windows
JOIN cluster_labels USING (cluster_id)
JOIN cluster_severities USING (cluster_id, cluster_label, label_conf)
