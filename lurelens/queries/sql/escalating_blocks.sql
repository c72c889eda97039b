WITH RECURSIVE fifth_ends AS (
    SELECT client_ip, window_start + INTERVAL 10 SECONDS AS ended
    FROM rate_breaches
    WHERE width_seconds = 10 AND streak_position >= 5
), blocks AS (
    SELECT client_ip, 1::BIGINT AS block_no, min(ended) AS blocked_from FROM fifth_ends GROUP BY client_ip
    UNION ALL
    SELECT client_ip, block_no + 1, min(ended)
    FROM blocks JOIN fifth_ends USING (client_ip)
    WHERE ended - INTERVAL 50 SECONDS >= blocked_from + INTERVAL 1 HOUR
    GROUP BY client_ip, block_no
)
SELECT client_ip, block_no, blocked_from, blocked_from + INTERVAL 1 HOUR AS blocked_until,
       count(*) FILTER (ts >= blocked_from AND ts < blocked_from + INTERVAL 1 HOUR) AS blocked_requests
FROM blocks JOIN access_requests USING (client_ip)
GROUP BY client_ip, block_no, blocked_from
