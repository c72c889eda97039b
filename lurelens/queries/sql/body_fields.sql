WITH bodies AS (
    SELECT event_id,
           CASE WHEN is_base64_encoded
                 AND regexp_full_match(body, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                THEN decode(from_base64(body), 'ignore') ELSE body END AS text
    FROM distinct_events
), formats AS (
    SELECT *, if(try(json_type(text)) = 'VARCHAR', try(text ->> '$'), text) AS inner_text,
           CASE WHEN try(json_type(text)) = 'OBJECT' THEN 'json'
                WHEN try(json_type(inner_text)) = 'OBJECT' THEN 'wrapped_json' ELSE 'form' END AS body_format
    FROM bodies
), pieces AS (
    SELECT event_id, unnest(string_split(text, '&')) AS piece, generate_subscripts(string_split(text, '&'), 1) AS place
    FROM formats
    WHERE body_format = 'form'
), escaped AS (
    SELECT event_id, place,
           [coalesce(array_to_string(
                [if(len(unit) = 3, upper(unit[2:]), hex(encode(unit)))
                 FOR unit IN regexp_extract_all(replace(side, '+', ' '), '%[0-9A-Fa-f]{2}|(?s:.)')], ''), '')
            FOR side IN [split_part(piece, '=', 1), regexp_extract(piece, '(?s)=(.*)', 1)]] AS hex_pair
    FROM pieces
    WHERE piece != ''
), pairs AS (
    SELECT event_id, place,
           [coalesce(array_to_string(
                [coalesce(try(decode(unhex(unit))), chr(65533))
                 FOR unit IN regexp_extract_all(side, '[CD].[89AB].|E.([89AB].){1,2}|F[0-4]([89AB].){1,3}|..')],
                ''), '')
            FOR side IN hex_pair] AS pair
    FROM escaped
)
SELECT event_id, field.key AS field_name, arg_max_null(field.value ->> '$', field.id) AS field_value, body_format
FROM formats, json_each(if(body_format = 'form', '{}', inner_text)) AS field
GROUP BY event_id, field_name, body_format
UNION ALL
SELECT event_id, pair[1], arg_min(pair[2], place), 'form' FROM pairs GROUP BY event_id, pair[1]
