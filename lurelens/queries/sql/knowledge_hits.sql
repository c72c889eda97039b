WITH scored AS (
    SELECT question_id, coalesce(top_k, 3) AS wanted, node_no, kb_id,
           round(list_cosine_similarity(embedding::DOUBLE[], vector), 9) AS score
    FROM kb_questions JOIN usable_embeddings USING (embedding) JOIN searchable_entries ON true
)
SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, node_no))::INTEGER AS hit_rank,
       node_no, kb_id, score
FROM scored
QUALIFY hit_rank <= wanted
