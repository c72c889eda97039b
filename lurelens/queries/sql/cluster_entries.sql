-- The operators' notes that apply to each predicted cluster.
WITH picks AS (
    SELECT DISTINCT cluster_id, if(cluster_id IN (SELECT cluster_id FROM cluster_map), cluster_id, -1) AS entry_id
    FROM predictions
)
SELECT picks.cluster_id,
       coalesce(label, 'Unknown') AS cluster_label,
       coalesce(severity, 'Investigate') AS severity,
       list_filter(coalesce(patterns, []), lambda hint: hint IS NOT NULL) AS hints,
       ticket_priority, firewall_action AS wanted_action, embedding
FROM picks LEFT JOIN cluster_map ON cluster_map.cluster_id = entry_id
