-- Method and normalised path of every request line that is HTTP.
WITH lines AS (
    SELECT request_line FROM log_line_fields UNION SELECT request_line FROM csv_log
), matched AS (
    SELECT request_line,
           unnest(regexp_extract(request_line, '^([A-Z]+)[\pZ\t-\r\x85]+([^\pZ\t-\r\x85]+)[\pZ\t-\r\x85]+HTTP/',
                                 ['http_method', 'target']))
    FROM lines
)
SELECT request_line, http_method, regexp_replace(split_part(target, '?', 1), '\p{Nd}+', '0', 'g') AS http_path
FROM matched
WHERE http_method != ''
