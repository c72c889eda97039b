SELECT 'text' AS origin, line_id AS seq, * EXCLUDE (line_id) FROM access_requests
UNION ALL
SELECT 'csv', row_id, NULL, * EXCLUDE (row_id) FROM csv_requests
