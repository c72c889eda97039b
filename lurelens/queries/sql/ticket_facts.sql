-- Triage tickets without their freely worded description and payload.
WITH hits AS (
    SELECT cluster_id, kb_id,
           row_number() OVER (
               PARTITION BY cluster_id
               ORDER BY round(list_cosine_similarity(embedding::DOUBLE[], vector), 9) DESC, node_no) AS hit_rank
    FROM cluster_entries JOIN usable_embeddings USING (embedding) JOIN searchable_entries ON true
    QUALIFY hit_rank <= 3
), cited AS (
    SELECT cluster_id, string_agg(kb_id, ', ' ORDER BY hit_rank) AS kb_ids FROM hits GROUP BY cluster_id
), paths AS (
    SELECT run_id, cluster_id, string_agg(http_path || '=' || hits, ' ' ORDER BY path_rank) AS top_paths
    FROM run_top_paths
    WHERE path_rank <= 3
    GROUP BY run_id, cluster_id
), volume AS (
    SELECT run_id, cluster_id, count(*) AS request_count,
           count(*) FILTER (status IN (401, 403, 404)) / count(*) AS ratio_4xx
    FROM windowed_requests JOIN predictions USING (client_ip, window_start)
    GROUP BY run_id, cluster_id
)
SELECT run_id, cluster_id, queue.severity, priority, firewall_action,
       format('[{}] Cluster {} — {}', queue.severity, cluster_id, queue.cluster_label)
           || coalesce(' (' || hints[1] || ')', '') AS summary,
       top_paths, request_count, ratio_4xx, coalesce(kb_ids, '') AS kb_ids
FROM triage_queue AS queue
JOIN cluster_entries USING (cluster_id)
JOIN paths USING (run_id, cluster_id)
JOIN volume USING (run_id, cluster_id)
LEFT JOIN cited USING (cluster_id)
WHERE queue.severity IN ('MEDIUM', 'HIGH', 'CRITICAL') AND priority IS NOT NULL
