WITH RECURSIVE fields AS (
    SELECT node_no, field.key AS name, arg_max(field.value, field.id) AS item
    FROM kb_nodes, json_each(if(try(json_type(node_json)) = 'OBJECT', node_json, '{}')) AS field
    GROUP BY node_no, name
    UNION ALL
    SELECT node_no, name, json_extract(item, '$[0]') FROM fields WHERE json_type(item) = 'ARRAY' AND name != '@id'
), literals AS (
    SELECT node_no, name,
           if(json_type(item) = 'OBJECT' AND name != '@id', json_extract(item, '$."@value"'), item) AS item
    FROM fields
), nodes AS (
    SELECT node_no,
           coalesce(max(item ->> '$') FILTER (name = '@id'), '') AS kb_id,
           max(item ->> '$') FILTER (name = 'rdfs:label') AS title,
           max(item ->> '$') FILTER (name = 'd3f:definition') AS content
    FROM literals
    WHERE json_type(item) = 'VARCHAR'
    GROUP BY node_no
)
SELECT node_no, kb_id, title, content, title || ' ' || content AS entry_text,
       usable.embedding IS NOT NULL AS searchable,
       sqrt(list_sum(list_transform(usable.embedding::DOUBLE[], lambda x: x * x))) AS embedding_norm
FROM nodes JOIN kb_nodes USING (node_no) LEFT JOIN usable_embeddings AS usable ON usable.embedding = kb_nodes.embedding
WHERE title != '' AND content != ''
