WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY score DESC, rule_order) AS place,
           score / (max(score) OVER (PARTITION BY cluster_id) + 1e-9) AS closeness
    FROM rule_scores
), runners_up AS (
    SELECT cluster_id, string_agg(label, '; ' ORDER BY place) AS labels
    FROM ranked
    WHERE place IN (2, 3) AND closeness >= 0.35
    GROUP BY cluster_id
)
SELECT cluster_id, rule_order,
       coalesce(label, 'Uncategorized / miscellaneous scanning') AS cluster_label,
       if(rule_order IS NULL, 0, round(least(coverage + if(hits >= 10, 0.15, 0), 1), 3)) AS label_conf,
       coalesce(matched_patterns, '') AS matched_patterns,
       coalesce(labels, '') AS secondary_labels
FROM (SELECT DISTINCT cluster_id FROM cluster_top_paths)
LEFT JOIN (SELECT * FROM ranked WHERE place = 1) USING (cluster_id)
LEFT JOIN runners_up USING (cluster_id)
