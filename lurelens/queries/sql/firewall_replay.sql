WITH known_good AS (
    SELECT client_ip, window_start, true AS is_benign
    FROM (SELECT client_ip, window_start, cluster_id FROM training_windows
          UNION ALL SELECT client_ip, window_start, cluster_id FROM predictions)
    JOIN cluster_map USING (cluster_id)
    WHERE severity = 'INFO'
), matches AS (
    SELECT rule_id, client_ip, is_benign, rule_id = min(rule_id) OVER (PARTITION BY line_id) AS decides
    FROM windowed_requests
    LEFT JOIN known_good USING (client_ip, window_start)
    JOIN firewall_conditions
      ON if(test = 'eq', value = if(kind = 'ip', client_ip, http_path), contains(http_path, value))
)
SELECT rule_id, action, rule_id IN (SELECT rule_id FROM firewall_conditions) AS active, count(decides) AS matched,
       count(*) FILTER (decides) AS decided, count(DISTINCT client_ip) FILTER (decides) AS clients,
       count(*) FILTER (decides AND is_benign) AS benign
FROM firewall_rules LEFT JOIN matches USING (rule_id)
GROUP BY rule_id, action
