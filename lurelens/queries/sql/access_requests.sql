SELECT line_id, log_name, client_ip, ts, request_line,
       coalesce(http_method, 'UNK') AS http_method,
       coalesce(http_path, '/') AS http_path,
       status_text::INTEGER AS status,
       CASE WHEN regexp_full_match(size_text, '[0-9]{1,18}') THEN size_text::BIGINT ELSE 0 END AS response_size,
       coalesce(agent, '') AS user_agent
FROM log_line_fields LEFT JOIN request_endpoints USING (request_line)
WHERE ts IS NOT NULL
