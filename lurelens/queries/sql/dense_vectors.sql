-- Every window's vector as a list; cluster_id is null for new windows.
WITH listed AS (
    SELECT client_ip, window_start, list(coalesce(weight, 0) ORDER BY idx) AS vector
    FROM (SELECT client_ip, window_start, idx FROM window_features, (SELECT DISTINCT idx FROM feature_vectors))
    LEFT JOIN feature_vectors USING (client_ip, window_start, idx)
    GROUP BY client_ip, window_start
)
SELECT client_ip, window_start, cluster_id, vector, nullif(sqrt(list_dot_product(vector, vector)), 0) AS norm
FROM listed LEFT JOIN training_windows USING (client_ip, window_start)
