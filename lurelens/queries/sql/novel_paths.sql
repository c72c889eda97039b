WITH novel AS (
    SELECT http_path, count(*) AS requests, count(DISTINCT client_ip) AS clients, count(DISTINCT run_id) AS runs,
           min(ts) AS first_seen, max(ts) AS last_seen, count(*) FILTER (cluster_id = -1) AS noise_requests,
           count(*) FILTER (status = 200) AS served
    FROM windowed_requests JOIN predictions USING (client_ip, window_start)
    WHERE http_path NOT IN (SELECT http_path FROM cluster_path_hits)
    GROUP BY http_path
), named AS (
    SELECT http_path, arg_min(label, rule_order) AS rule_label
    FROM path_rule_matches JOIN label_rules USING (rule_order)
    GROUP BY http_path
)
SELECT * FROM novel LEFT JOIN named USING (http_path)
