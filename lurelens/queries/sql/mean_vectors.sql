-- The mean vector of each cluster's labelled windows.
WITH entries AS (
    SELECT cluster_id, generate_subscripts(vector, 1) AS idx, unnest(vector) AS weight
    FROM dense_vectors
    WHERE cluster_id != -1
)
SELECT cluster_id, list(weight ORDER BY idx) AS centre
FROM (SELECT cluster_id, idx, avg(weight) AS weight FROM entries GROUP BY ALL)
GROUP BY cluster_id
