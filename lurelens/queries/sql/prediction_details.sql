SELECT windows.* EXCLUDE (avg_response_size, std_response_size), cluster_id, cluster_strength
FROM window_features AS windows JOIN predictions USING (client_ip, window_start)
