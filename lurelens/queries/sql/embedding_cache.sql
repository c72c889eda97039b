SELECT min(node_no) AS node_no, entry_text, count(*) AS entries,
       if(bool_or(searchable), 'reused', 'encoded') AS operation, min(node_no) FILTER (searchable) AS vector_node,
       32 AS dimensions, 1::DOUBLE AS vector_length
FROM knowledge_entries
GROUP BY entry_text
