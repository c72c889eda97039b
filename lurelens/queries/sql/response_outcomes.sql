SELECT http_method, http_path,
       count(*) AS requests,
       count(*) FILTER (status = 429) AS limited,
       count(*) FILTER (status = 403) AS blocked,
       count(*) FILTER (status = 401) AS rejected,
       count(*) FILTER (status = 200) AS served,
       requests - limited - blocked - rejected - served AS other,
       CASE http_method || ' ' || http_path
           WHEN 'POST /api/auth/login' THEN served + other
           WHEN 'GET /' THEN requests - served END AS unexpected,
       limited / requests AS limited_share,
       blocked / requests AS blocked_share,
       rejected / requests AS rejected_share,
       served / requests AS served_share,
       unexpected / requests AS unexpected_share
FROM access_requests
GROUP BY http_method, http_path
