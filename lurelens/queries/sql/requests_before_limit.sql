WITH cycles AS (
    SELECT *, 1 + count(*) FILTER (status = 429) OVER earlier AS cycle_no
    FROM access_requests
    WINDOW earlier AS (PARTITION BY client_ip ORDER BY ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT client_ip, cycle_no, count(*) AS requests, min(ts) AS started_at, max(ts) AS limited_at
FROM cycles
GROUP BY client_ip, cycle_no
HAVING bool_or(status = 429)
