SELECT question_id, count(hit_rank)::INTEGER AS hit_count,
       coalesce(string_agg('[KB-ID: ' || kb_id || '] ' || title || E'\nContent: ' || content, E'\n\n---\n\n'
                           ORDER BY hit_rank), '') AS reference_text
FROM kb_questions LEFT JOIN knowledge_hits USING (question_id) LEFT JOIN knowledge_entries USING (node_no, kb_id)
GROUP BY question_id
