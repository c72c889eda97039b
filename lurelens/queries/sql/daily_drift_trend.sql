SELECT traffic_day, cluster_id, train_n, new_n, new_n / sum(new_n) OVER (PARTITION BY traffic_day) AS new_share,
       drift_score, status
FROM period_drift
WHERE traffic_day IS NOT NULL
