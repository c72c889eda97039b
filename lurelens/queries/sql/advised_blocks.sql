WITH blocks AS (
    SELECT target_kind, target, target_kind || ' eq ' || target AS expression,
           CASE WHEN rule_id IS NULL THEN 'create' WHEN action = 'allow' THEN 'exempt' ELSE 'covered' END AS operation,
           rule_id, count(DISTINCT run_id) AS runs, min(run_id) AS first_run, max(run_id) AS last_run,
           sum(requests)::BIGINT AS requests,
           strptime(min(run_id), '%Y%m%dT%H%M%SZ') + INTERVAL 5 MINUTES AS advised_at
    FROM firewall_targets LEFT JOIN firewall_conditions USING (rule_id)
    WHERE firewall_action IN ('block_ip', 'block_path')
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM access_requests
           WHERE ts >= advised_at AND target = if(target_kind = 'ip', client_ip, http_path)) AS later_requests
FROM blocks
