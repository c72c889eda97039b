WITH bodies AS (
    SELECT event_id, body_format, map(list(field_name), list(field_value)) AS fields FROM body_fields GROUP BY ALL
), sources AS (
    SELECT event_id,
           if(cardinality(query_string_parameters) > 0, query_string_parameters, query_fallback) AS query,
           concat(query['username'], query['email'], query['user'], query['password']) != '' AS in_query,
           if(in_query, 'query', coalesce(body_format, 'none')) AS origin,
           if(in_query, query, fields) AS given
    FROM distinct_events LEFT JOIN bodies USING (event_id)
)
SELECT event_id, origin,
       coalesce(nullif(given['username'], ''), nullif(given['email'], ''), nullif(given['user'], '')) AS username,
       given['password'] AS password, given['email'] AS email
FROM sources
