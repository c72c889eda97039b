SELECT embedding
FROM (SELECT embedding FROM kb_nodes UNION SELECT embedding FROM kb_questions UNION SELECT embedding FROM cluster_map)
WHERE len(embedding) = 32
  AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
  AND len(list_filter(embedding, lambda x: x != 0)) > 0
