-- DuckDB lower-cases letter by letter, so the dotted capital I and the final sigma are spelled out.
WITH lowered AS (
    SELECT client_ip, window_start,
           lower(regexp_replace(replace(path_text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text
    FROM window_features
), tokenised AS (
    SELECT *, regexp_extract_all(text, '[^/\pZ\t-\r\x85]+') AS tokens FROM lowered
), terms AS (
    SELECT client_ip, window_start, unnest(tokens) AS term FROM tokenised
    UNION ALL
    SELECT client_ip, window_start, unnest(tokens[:-2]) || ' ' || unnest(tokens[2:]) FROM tokenised
)
SELECT client_ip, window_start, term, count(*) AS tf FROM terms GROUP BY ALL
