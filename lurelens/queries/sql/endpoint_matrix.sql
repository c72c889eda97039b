WITH picked AS (
    SELECT mode, http_path,
           (row_number() OVER (PARTITION BY mode ORDER BY sum(hits) DESC, http_path))::INTEGER AS column_no
    FROM cluster_path_hits, (VALUES ('count'), ('row_pct'), ('cluster_pct')) AS modes (mode)
    WHERE mode = 'count' OR cluster_id != -1
    GROUP BY mode, http_path
    QUALIFY column_no <= 20
), cells AS (
    SELECT mode, cluster_id, column_no, http_path, cluster_requests, coalesce(hits, 0) AS hits
    FROM (SELECT * FROM picked, (SELECT DISTINCT cluster_id, cluster_requests FROM cluster_path_hits))
    LEFT JOIN cluster_path_hits USING (cluster_id, cluster_requests, http_path)
    WHERE mode != 'cluster_pct' OR cluster_id != -1
)
SELECT mode, cluster_id, column_no, http_path,
       CASE mode
           WHEN 'count' THEN hits
           WHEN 'row_pct' THEN 100 * hits / nullif(sum(hits) OVER (PARTITION BY mode, cluster_id), 0)
           ELSE (2000 * hits + cluster_requests) // (2 * cluster_requests) / 10 END AS cell
FROM cells
