WITH covered AS (
    SELECT until, client_ip, window_start, cluster_id, request_count
    FROM (SELECT max(window_start) AS until FROM training_windows GROUP BY window_start::DATE)
    JOIN training_windows ON window_start <= until
), vocabularies AS (
    SELECT until, count(*) AS df
    FROM covered JOIN path_terms USING (client_ip, window_start)
    GROUP BY until, term
    HAVING df >= 2
    QUALIFY row_number() OVER (PARTITION BY until ORDER BY sum(tf) DESC, term) <= 500
), versions AS (
    SELECT until, count(*) AS exemplars,
           count(*) FILTER (cluster_id = -1) AS noise_exemplars,
           count(DISTINCT cluster_id) FILTER (cluster_id != -1) AS clusters,
           avg(request_count) AS request_count_mean,
           coalesce(nullif(stddev_pop(request_count), 0), 1) AS request_count_scale
    FROM covered
    GROUP BY until
)
SELECT strftime(until, '%Y%m%d_%H%M%S') AS version, until = max(until) OVER () AS is_latest,
       exemplars, noise_exemplars, clusters,
       count(df) AS terms, coalesce(sum(ln((1 + exemplars) / (1 + df)) + 1), 0) AS idf_sum,
       request_count_mean, request_count_scale
FROM versions LEFT JOIN vocabularies USING (until)
GROUP BY until, exemplars, noise_exemplars, clusters, request_count_mean, request_count_scale
