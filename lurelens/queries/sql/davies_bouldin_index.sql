WITH spreads AS (
    SELECT cluster_id, any_value(centre) AS centre, count(*) AS windows, avg(list_distance(vector, centre)) AS spread
    FROM dense_vectors JOIN mean_vectors USING (cluster_id)
    GROUP BY cluster_id
), ratios AS (
    SELECT one.cluster_id, one.windows, one.spread,
           max(if(list_distance(one.centre, other.centre) < 1e-9, 0,
                  (one.spread + other.spread) / list_distance(one.centre, other.centre))) AS ratio
    FROM spreads AS one LEFT JOIN spreads AS other ON one.cluster_id != other.cluster_id
    GROUP BY ALL
)
SELECT cluster_id, windows, round(spread, 6) AS spread, round(ratio, 6) AS worst_ratio,
       round(avg(ratio) OVER (), 6) AS overall_index
FROM ratios
