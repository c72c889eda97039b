SELECT client_ip, window_start, strftime(window_start, '%Y%m%dT%H%M%SZ') AS run_id, request_count, ratio_4xx,
       if(distance > quantile_cont(distance, 0.85) OVER (PARTITION BY window_start) + 1e-14, -1, cluster_id)
           AS cluster_id,
       1 - distance AS cluster_strength
FROM nearest_training_window JOIN window_features USING (client_ip, window_start)
