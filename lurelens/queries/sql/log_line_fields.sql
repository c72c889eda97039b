-- Every line with its fields. [\pZ\t-\r\x85] is Unicode white space.
WITH trimmed AS (
    SELECT line_id, log_name,
           regexp_replace(regexp_replace(line, '^/[^:]*:', ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
    FROM access_log
), matched AS (
    SELECT *, unnest(regexp_extract(
        coalesce(text, ''),
        replace(replace('^(\S+)\s+\S+\s+\S+\s+\[([^\]]+)\]\s+"([^"]*)"\s+([0-9]{3})\s+(\S+)(?:\s+"[^"]*"\s+"([^"]*)")?',
                        '\s', '[\pZ\t-\r\x85]'), '\S', '[^\pZ\t-\r\x85]'),
        ['client_ip', 'time_text', 'request_line', 'status_text', 'size_text', 'agent']))
    FROM trimmed
)
SELECT *,
       CASE WHEN regexp_full_match(time_text, '\d{1,2}/[A-Za-z]{3}/\d{4}(:\d\d){3} [+-]\d{4}')
            THEN make_timestamp(epoch_us(try_strptime(time_text, '%d/%b/%Y:%H:%M:%S %z'))) END AS ts
FROM matched
