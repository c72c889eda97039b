SELECT run_id, count(*) AS total_windows, count(*) FILTER (cluster_id = -1) AS noise_windows,
       noise_windows / total_windows AS noise_rate, avg(cluster_strength) AS avg_strength
FROM predictions
GROUP BY run_id
