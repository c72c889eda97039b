SELECT windows.*, labels.cluster_id
FROM window_features AS windows
JOIN window_labels AS labels
  ON labels.client_ip = windows.client_ip AND epoch_us(labels.window_start) = epoch_us(windows.window_start)
