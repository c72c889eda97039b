-- For every requested path and rule, the first pattern that matches.
WITH patterns AS (
    SELECT rule_order, unnest(patterns) AS pattern, generate_subscripts(patterns, 1) AS place FROM label_rules
)
SELECT http_path, rule_order, arg_min(pattern, place) AS pattern
FROM (SELECT DISTINCT http_path FROM access_requests), patterns
WHERE try(regexp_matches(http_path, pattern, 'i'))
GROUP BY http_path, rule_order
