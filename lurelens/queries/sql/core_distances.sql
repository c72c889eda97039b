SELECT client_ip, window_start,
       (min(distance, 5) FILTER (neighbour_ip != client_ip OR neighbour_start != window_start))[5] AS core_distance
FROM cosine_distances
WHERE NOT is_new
GROUP BY client_ip, window_start
