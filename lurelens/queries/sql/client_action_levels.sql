WITH activity AS (
    SELECT client_ip, cluster_id, count(*) AS windows, sum(request_count)::BIGINT AS requests,
           min(window_start) AS first_window, max(window_start) AS last_window, severity
    FROM predictions JOIN cluster_entries USING (cluster_id)
    GROUP BY client_ip, cluster_id, severity
)
SELECT *, (sum(requests) OVER (PARTITION BY client_ip))::BIGINT AS client_requests,
       first_value(severity) OVER (
           PARTITION BY client_ip
           ORDER BY list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'INFO'], severity) NULLS LAST, severity
       ) AS action_level
FROM activity
