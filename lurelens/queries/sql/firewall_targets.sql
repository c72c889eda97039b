WITH queued AS (
    SELECT run_id, cluster_id, triage_queue.severity, firewall_action, client_ip, windowed_requests.http_path,
           CASE firewall_action
               WHEN 'rate_limit' THEN windowed_requests.http_path = run_top_paths.http_path
               WHEN 'block_path' THEN len(list_filter(hints, lambda hint: hint != '' AND contains(
                   translate(windowed_requests.http_path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   translate(hint, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')))) > 0
               ELSE false END AS aimed
    FROM windowed_requests
    JOIN predictions USING (client_ip, window_start)
    JOIN triage_queue USING (run_id, cluster_id)
    JOIN run_top_paths USING (run_id, cluster_id)
    JOIN cluster_entries USING (cluster_id)
    WHERE path_rank = 1
), covered AS (
    SELECT *, if(aimed, 'path', if(firewall_action = 'challenge_all', 'site', 'ip')) AS target_kind,
           CASE target_kind WHEN 'path' THEN http_path WHEN 'ip' THEN client_ip ELSE '*' END AS target
    FROM queued
    QUALIFY aimed = bool_or(aimed) OVER (PARTITION BY run_id, cluster_id)
), targets AS (
    SELECT run_id, cluster_id, severity, firewall_action, target_kind, target,
           count(*) AS requests, count(DISTINCT client_ip) AS clients
    FROM covered
    GROUP BY ALL
)
SELECT *, (SELECT min(rule_id) FROM firewall_conditions
           WHERE kind = target_kind AND if(test = 'eq', target = value, contains(target, value))) AS rule_id
FROM targets
