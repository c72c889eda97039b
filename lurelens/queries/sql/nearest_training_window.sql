WITH nearest AS (
    SELECT client_ip, window_start,
           min(struct_pack(distance, neighbour_start, neighbour_ip, cluster_id)) AS best
    FROM cosine_distances
    WHERE is_new
    GROUP BY client_ip, window_start
)
SELECT client_ip, window_start, best.neighbour_ip, best.neighbour_start, best.cluster_id, best.distance FROM nearest
