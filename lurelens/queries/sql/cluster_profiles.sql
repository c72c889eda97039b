SELECT cluster_id, count(*) AS windows,
       (20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 10000 AS share,
       avg(request_count) AS mean_request_count,
       avg(unique_paths) AS mean_unique_paths,
       avg(status_401) AS mean_status_401,
       avg(status_403) AS mean_status_403,
       avg(status_429) AS mean_status_429,
       avg(avg_response_size) AS mean_avg_response_size,
       avg(ratio_4xx) AS mean_ratio_4xx
FROM training_windows
GROUP BY cluster_id
