WITH addresses AS (
    SELECT address,
           nullif(translate(trim(address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
               AS folded
    FROM (SELECT address FROM blocklist UNION SELECT source_ip FROM login_attempts)
), listings AS (
    SELECT folded, feed, true AS found FROM blocklist JOIN addresses USING (address)
)
SELECT event_id, ts, source_ip, count(found) > 0 AS listed,
       coalesce(string_agg(DISTINCT feed, ',' ORDER BY feed), '') AS feeds
FROM login_attempts LEFT JOIN addresses ON address = source_ip LEFT JOIN listings USING (folded)
GROUP BY event_id, ts, source_ip
