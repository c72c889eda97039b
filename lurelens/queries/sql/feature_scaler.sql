SELECT feature, feature_no, avg(amount) AS mean, if(min(amount) = max(amount), 1, stddev_pop(amount)) AS scale
FROM window_counters JOIN training_windows USING (client_ip, window_start)
GROUP BY feature, feature_no
