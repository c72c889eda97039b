WITH behaviour AS (
    SELECT run_id, cluster_id, avg(request_count) AS mean_requests, avg(ratio_4xx) AS mean_ratio_4xx
    FROM predictions JOIN cluster_entries USING (cluster_id)
    WHERE severity = 'INFO'
    GROUP BY run_id, cluster_id
), path_signs AS (
    SELECT run_id, cluster_id,
           bool_or(contains(lower(http_path), '.env')) AS secrets_flag,
           bool_or(coalesce(severity IN ('HIGH', 'CRITICAL'), false) AND score IS NULL) AS shift_flag
    FROM run_top_paths
    LEFT JOIN path_rule_matches USING (http_path)
    LEFT JOIN label_rules USING (rule_order)
    LEFT JOIN rule_scores USING (cluster_id, rule_order)
    GROUP BY run_id, cluster_id
)
SELECT run_id, cluster_id, mean_requests, behaviour.mean_ratio_4xx, mean_request_count AS baseline_requests,
       secrets_flag,
       round(behaviour.mean_ratio_4xx, 9) > 0.05 AS error_flag,
       coalesce(round(mean_requests, 9) > round(2 * mean_request_count, 9), false) AS volume_flag,
       shift_flag,
       secrets_flag OR error_flag OR volume_flag OR shift_flag AS anomalous
FROM behaviour JOIN path_signs USING (run_id, cluster_id) LEFT JOIN cluster_profiles USING (cluster_id)
