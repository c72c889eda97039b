SELECT coalesce(cluster_label, 'Unknown / New') AS pred_label, count(*) AS windows,
       count(DISTINCT cluster_id) AS clusters
FROM predictions LEFT JOIN cluster_labels USING (cluster_id)
GROUP BY pred_label
