WITH kept AS (
    SELECT term, count(*) AS df, sum(tf)::BIGINT AS total_tf
    FROM path_terms JOIN training_windows USING (client_ip, window_start)
    GROUP BY term
    HAVING df >= 2
    ORDER BY total_tf DESC, term
    LIMIT 500
)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS idx, df, total_tf,
       ln((1 + (SELECT count(*) FROM training_windows)) / (1 + df)) + 1 AS idf
FROM kept
