WITH clustered AS (
    SELECT log_name, client_ip, status, coalesce(window_labels.cluster_id, predictions.cluster_id, -1) AS cluster_id
    FROM windowed_requests
    LEFT JOIN window_labels USING (client_ip, window_start)
    LEFT JOIN predictions USING (client_ip, window_start)
), described AS (
    SELECT scope, if(scope = 'log', log_name, '') AS log_name, client_ip, status,
           coalesce(label, 'Unknown') AS category, coalesce(severity, 'Investigate') AS severity
    FROM (SELECT *, if(cluster_id IN (SELECT cluster_id FROM cluster_map), cluster_id, -1) AS entry_id FROM clustered)
    LEFT JOIN cluster_map ON cluster_map.cluster_id = entry_id, (VALUES ('log'), ('all')) scopes(scope)
)
SELECT scope, log_name, category, severity, count(*) AS requests,
       count(*) FILTER (status = 403) AS blocked,
       count(*) FILTER (status = 429) AS limited,
       count(*) FILTER (status = 200) AS served,
       (blocked + limited) / requests AS stop_rate,
       count(DISTINCT client_ip) AS clients,
       clients - count(DISTINCT client_ip) FILTER (status IN (403, 429)) AS unstopped_clients
FROM described
GROUP BY scope, log_name, category, severity
