SELECT cluster_id,
       (row_number() OVER (PARTITION BY cluster_id ORDER BY window_start, client_ip))::INTEGER AS sample_no,
       client_ip, window_start, request_count, left(path_text, 120) AS path_preview
FROM training_windows
QUALIFY sample_no <= 20
