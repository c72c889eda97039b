WITH rated AS (
    SELECT cluster_id, cluster_id = -1 AS is_noise, cluster_label, label_conf,
           coalesce(rules.severity, 'LOW') AS severity,
           coalesce(list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'INFO'], coalesce(rules.severity, 'LOW')) - 1,
                    99) AS severity_rank,
           if(rules.severity IS NULL, 'Low', ticket_priority) AS ticket_priority, description
    FROM cluster_labels LEFT JOIN label_rules AS rules USING (rule_order)
)
SELECT *, (row_number() OVER (ORDER BY severity_rank, label_conf DESC, cluster_id))::INTEGER AS review_order FROM rated
