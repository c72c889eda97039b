-- The drift check for each day of new windows and, with a null day, for all of them together.
WITH batches AS (
    SELECT *, unnest([window_start::DATE, NULL]) AS traffic_day FROM nearest_training_window
), assigned AS (
    SELECT traffic_day, client_ip, window_start,
           if(distance > quantile_cont(distance, 0.85) OVER (PARTITION BY traffic_day) + 1e-14, -1, cluster_id)
               AS cluster_id
    FROM batches
), entries AS (
    SELECT traffic_day, assigned.cluster_id, generate_subscripts(vector, 1) AS idx, unnest(vector) AS weight
    FROM assigned JOIN dense_vectors USING (client_ip, window_start)
), moved AS (
    SELECT traffic_day, cluster_id, new_n, list(weight ORDER BY idx) AS new_centre
    FROM (SELECT traffic_day, cluster_id, idx, count(*) AS new_n, avg(weight) AS weight FROM entries GROUP BY ALL)
    GROUP BY ALL
), scores AS (
    SELECT traffic_day, cluster_id, new_n,
           CASE WHEN centre IS NULL THEN NULL
                WHEN least(list_dot_product(centre, centre), list_dot_product(new_centre, new_centre)) < 1e-24 THEN 1
                ELSE round(1 - list_cosine_similarity(centre, new_centre), 4) END AS drift_score
    FROM moved LEFT JOIN mean_vectors USING (cluster_id)
), clusters AS (
    SELECT cluster_id, sum(windows)::BIGINT AS train_n
    FROM (SELECT cluster_id, windows FROM cluster_profiles UNION ALL SELECT -1, 0)
    GROUP BY cluster_id
), grid AS (
    SELECT * FROM (SELECT traffic_day FROM batches UNION SELECT NULL), clusters
)
SELECT grid.*, coalesce(new_n, 0) AS new_n, drift_score,
       CASE WHEN drift_score IS NULL THEN 'absent' WHEN drift_score > 0.3 THEN 'HIGH'
            WHEN drift_score > 0.1 THEN 'MED' ELSE 'LOW' END AS status
FROM grid
LEFT JOIN scores ON scores.cluster_id = grid.cluster_id AND scores.traffic_day IS NOT DISTINCT FROM grid.traffic_day
