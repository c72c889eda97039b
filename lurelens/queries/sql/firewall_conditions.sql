-- The active firewall rules, taken apart.
SELECT rule_id, action, split_part(expression, ' ', 1) AS kind, split_part(expression, ' ', 2) AS test,
       substr(expression, length(kind) + length(test) + 3) AS value
FROM firewall_rules
WHERE paused IS NOT TRUE AND action IN ('block', 'challenge', 'allow') AND value != ''
  AND kind || ' ' || test IN ('ip eq', 'path eq', 'path contains')
