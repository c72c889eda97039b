WITH terms AS (
    SELECT cluster_id, feature AS term, round(weight, 9) AS weight FROM cluster_centroids WHERE block = 'text'
)
SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY weight DESC, term))::INTEGER AS term_rank,
       term, weight
FROM terms
QUALIFY term_rank <= 10
