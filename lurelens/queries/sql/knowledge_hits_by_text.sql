WITH texts AS (
    SELECT true AS is_entry, node_no AS id, entry_text AS text FROM knowledge_entries
    UNION ALL
    SELECT false, question_id, question FROM kb_questions
), words AS (
    SELECT is_entry, id, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\pL\pN_]{2,}')) AS word
    FROM texts
), numbers AS (
    SELECT is_entry, id, place, sum(('0x' || substr(sha256(word), 2 * place + 1, 2))::INTEGER - 127.5)::DOUBLE AS number
    FROM words, range(32) AS places(place)
    GROUP BY ALL
), vectors AS (
    SELECT is_entry, id, list(number ORDER BY place) AS vector FROM numbers GROUP BY ALL HAVING bool_or(number != 0)
), scored AS (
    SELECT asked.id AS question_id, entry.id AS node_no,
           round(list_cosine_similarity(asked.vector, entry.vector), 9) AS score
    FROM vectors AS asked, vectors AS entry
    WHERE entry.is_entry AND NOT asked.is_entry
)
SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, node_no))::INTEGER AS hit_rank,
       node_no, kb_id, title, score
FROM scored JOIN kb_questions USING (question_id) JOIN knowledge_entries USING (node_no)
QUALIFY hit_rank <= coalesce(top_k, 3)
