WITH sources AS (
    SELECT source_ip, count(*) AS attempts, min(ts) AS first_seen, max(ts) AS last_seen,
           count(DISTINCT fields.username) AS usernames, count(DISTINCT nullif(password, '')) AS passwords,
           bool_or(listed) AS listed
    FROM listed_clients JOIN login_fields AS fields USING (event_id)
    WHERE source_ip IS NOT NULL
    GROUP BY source_ip
), targeted AS (
    SELECT source_ip, count(DISTINCT account_id) AS found
    FROM (SELECT source_ip, unnest([username, email]) AS email FROM login_attempts) JOIN accounts USING (email)
    GROUP BY source_ip
), browsing AS (
    SELECT client_ip AS source_ip, count(*) AS requests, count(*) FILTER (status = 429) AS limited
    FROM access_requests
    GROUP BY client_ip
)
SELECT source_ip, attempts, first_seen, last_seen, usernames, passwords, coalesce(found, 0) AS accounts_targeted,
       listed, coalesce(requests, 0) AS web_requests, coalesce(limited, 0) AS web_limited
FROM sources LEFT JOIN targeted USING (source_ip) LEFT JOIN browsing USING (source_ip)
