-- From every window to every labelled window.
SELECT one.client_ip, one.window_start, one.cluster_id IS NULL AS is_new,
       other.client_ip AS neighbour_ip, other.window_start AS neighbour_start, other.cluster_id,
       round(least(greatest(1 - coalesce(list_dot_product(one.vector, other.vector) / one.norm / other.norm, 0), 0), 2),
             9) AS distance
FROM dense_vectors AS one JOIN dense_vectors AS other ON other.cluster_id IS NOT NULL
