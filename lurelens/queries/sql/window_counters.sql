-- The numeric features of every window, one row each.
SELECT client_ip, window_start,
       unnest(['request_count', 'unique_paths', 'unique_methods', 'status_200', 'status_401', 'status_403',
               'status_404', 'status_429', 'status_500', 'avg_response_size', 'std_response_size', 'ratio_4xx',
               'ratio_429', 'ratio_5xx']) AS feature,
       unnest(range(14))::INTEGER AS feature_no,
       unnest([request_count, unique_paths, unique_methods, status_200, status_401, status_403,
               status_404, status_429, status_500, avg_response_size, std_response_size, ratio_4xx,
               ratio_429, ratio_5xx]) AS amount
FROM window_features
