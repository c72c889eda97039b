SELECT cluster_id, train_n, new_n,
       train_n / greatest(sum(train_n) OVER (), 1) AS train_share,
       new_n / greatest(sum(new_n) OVER (), 1) AS new_share,
       CASE WHEN new_n = 0 THEN 'train_only' WHEN train_n = 0 THEN 'new_only' ELSE 'both' END AS presence
FROM drift_report
WHERE train_n + new_n > 0
