WITH matched AS (
    SELECT cluster_id, rule_order, sum(hits)::BIGINT AS hits, count(*) AS matched_paths,
           string_agg(DISTINCT pattern, ', ' ORDER BY pattern) AS matched_patterns
    FROM cluster_top_paths JOIN path_rule_matches USING (http_path)
    GROUP BY cluster_id, rule_order
), totals AS (
    SELECT cluster_id, sum(hits)::DOUBLE AS total FROM cluster_top_paths GROUP BY cluster_id
)
SELECT cluster_id, rule_order, label, hits, matched_paths, matched_patterns,
       hits / (total + 1e-9) AS coverage,
       if(hits >= min_hits, 10, 0) + 5 * coverage + 0.1::DOUBLE * matched_paths AS score
FROM matched JOIN totals USING (cluster_id) JOIN label_rules USING (rule_order)
