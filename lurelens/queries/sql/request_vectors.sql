WITH words AS (
    SELECT client_ip, window_start, unnest(regexp_extract_all(lower(request_text), '[\pL\pN_]{2,}')) AS word
    FROM (SELECT * REPLACE (replace(request_text, 'İ', 'i' || chr(775)) AS request_text) FROM request_sequences)
), counted AS (
    SELECT client_ip, window_start, word, count(*) AS tf FROM words GROUP BY ALL
), kept AS (
    SELECT word, ln((1 + (SELECT count(*) FROM request_sequences)) / (1 + count(*))) + 1 AS idf
    FROM counted
    GROUP BY word
    ORDER BY sum(tf) DESC, word
    LIMIT 100
), counters AS (
    SELECT client_ip, window_start,
           unnest(range(7)) AS feature_no,
           unnest(['request_count', 'unique_requests', 'unique_status_codes', 'status_401', 'status_403',
                   'status_429', 'avg_response_size']) AS feature,
           unnest([request_count, unique_requests, unique_status_codes, status_401, status_403,
                   status_429, avg_response_size]) AS amount
    FROM request_sequences
)
SELECT client_ip, window_start, (dense_rank() OVER (ORDER BY word) - 1)::INTEGER AS idx, 'text' AS block,
       word AS feature, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY client_ip, window_start)) AS weight
FROM counted JOIN kept USING (word)
UNION ALL
SELECT client_ip, window_start, (feature_no + (SELECT count(*) FROM kept))::INTEGER, 'numeric', feature,
       (amount - avg(amount) OVER alike) / coalesce(nullif(stddev_pop(amount) OVER alike, 0), 1)
FROM counters
WINDOW alike AS (PARTITION BY feature)
