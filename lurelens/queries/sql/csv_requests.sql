WITH typed AS (
    SELECT row_id, request_line,
           trim(regexp_replace(trim(source_and_ip, ' '), '^/[^:]*:', ''), ' ') AS client_ip,
           try_strptime(regexp_extract(trim(ts, '[] '), '^\d{1,2}/[A-Za-z]{3}/\d{4}(:\d\d){3}$'),
                        '%d/%b/%Y:%H:%M:%S') AS ts,
           TRY_CAST(regexp_extract(trim(status, ' '), '^([0-9]{1,9})(\.0)?$', 1) AS INTEGER) AS status,
           TRY_CAST(regexp_extract(trim(response_size, ' '), '^([0-9]{1,18})(\.0)?$', 1) AS BIGINT) AS size,
           coalesce(user_agent, '') AS user_agent
    FROM csv_log
)
SELECT row_id, client_ip, ts, request_line,
       coalesce(http_method, 'UNK') AS http_method,
       coalesce(http_path, '/') AS http_path,
       status, coalesce(size, 0) AS response_size, user_agent
FROM typed LEFT JOIN request_endpoints USING (request_line)
WHERE client_ip != '' AND ts IS NOT NULL AND status IS NOT NULL
