SELECT if(grouping(log_name) = 1, 'all', 'log') AS scope,
       coalesce(log_name, '') AS log_name,
       count(*) AS lines_read,
       count(*) FILTER (coalesce(text, '') = '') AS blank_lines,
       count(*) FILTER (text != '' AND status_text = '') AS malformed_lines,
       count(*) FILTER (status_text != '' AND ts IS NULL) AS bad_time_lines,
       count(ts) AS rows_parsed, min(ts) AS first_ts, max(ts) AS last_ts
FROM log_line_fields
GROUP BY ROLLUP (log_name)
