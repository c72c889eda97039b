SELECT node_no, kb_id, embedding::DOUBLE[] AS vector FROM knowledge_entries JOIN kb_nodes USING (node_no)
WHERE searchable
