-- The digests are those of a session whose password salt is 'lurelens'.
-- The digests use the default salt.
SELECT event_id, make_timestamp(epoch_us(received_at)) AS ts,
       coalesce(nullif(request_context.http.source_ip, ''), nullif(request_context.identity.source_ip, ''))
           AS source_ip,
       coalesce(nullif(headers['User-Agent'], ''), nullif(headers['user-agent'], '')) AS user_agent,
       coalesce(nullif(http_method, ''), nullif(request_context.http.method, ''), 'UNKNOWN') AS method,
       coalesce(nullif(raw_path, ''), nullif(event_path, ''), '/') AS path,
       username, email, coalesce(password, '') != '' AS has_password,
       sha256('lurelens:' || nullif(password, '')) AS password_digest,
       coalesce(cardinality(headers), 0)::INTEGER AS header_count
FROM distinct_events JOIN login_fields USING (event_id)
WHERE upper(method) != 'OPTIONS'
