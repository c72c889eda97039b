WITH texts AS (
    SELECT true AS is_entry, node_no AS id, entry_text AS text FROM knowledge_entries
    UNION ALL
    SELECT false, question_id, question FROM kb_questions
), words AS (
    SELECT is_entry, id, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\pL\pN_]{2,}')) AS word
    FROM texts
), vocabulary AS (
    SELECT word, ln((1 + (SELECT count(*) FROM knowledge_entries)) / (1 + count(DISTINCT id))) + 1 AS idf
    FROM words
    WHERE is_entry
    GROUP BY word
), weights AS (
    SELECT is_entry, id, word,
           count(*) * idf / sqrt(sum(pow(count(*) * idf, 2)) OVER (PARTITION BY is_entry, id)) AS weight
    FROM words JOIN vocabulary USING (word)
    GROUP BY is_entry, id, word, idf
), scored AS (
    SELECT asked.id AS question_id, entry.id AS node_no, round(sum(asked.weight * entry.weight), 9) AS score
    FROM weights AS asked JOIN weights AS entry USING (word)
    WHERE entry.is_entry AND NOT asked.is_entry
    GROUP BY ALL
)
SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, node_no))::INTEGER AS hit_rank,
       node_no, kb_id, score
FROM scored JOIN kb_questions USING (question_id) JOIN knowledge_entries USING (node_no)
QUALIFY hit_rank <= coalesce(top_k, 3)
