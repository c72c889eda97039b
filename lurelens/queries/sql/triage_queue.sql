WITH rated AS (
    SELECT run_id, cluster_id, cluster_label, windows, wanted_action,
           coalesce(anomalous, false) AS benign_anomaly,
           if(anomalous, 'HIGH', severity) AS rating,
           coalesce(list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'INFO'], rating) - 1, 99) AS severity_rank,
           if(anomalous, 'High', ticket_priority) AS priority
    FROM run_rollups
    JOIN cluster_entries USING (cluster_id, cluster_label, severity)
    LEFT JOIN benign_anomalies USING (run_id, cluster_id)
    WHERE severity != 'INFO' OR anomalous
)
SELECT run_id, cluster_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY severity_rank, cluster_id))::INTEGER AS queue_position,
       cluster_label, windows, benign_anomaly, rating AS severity, severity_rank, priority,
       CASE WHEN wanted_action = 'challenge_all' AND rating != 'CRITICAL' THEN 'block_ip'
            WHEN wanted_action = 'rate_limit' AND row_number() OVER alike > 1 THEN 'block_ip'
            ELSE coalesce(wanted_action, 'block_ip') END AS firewall_action
FROM rated
WINDOW alike AS (PARTITION BY run_id, wanted_action ORDER BY severity_rank, cluster_id)
