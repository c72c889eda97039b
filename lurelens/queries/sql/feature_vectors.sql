SELECT client_ip, window_start, idx, 'text' AS block, term AS feature,
       tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY client_ip, window_start)) AS weight
FROM path_terms JOIN path_vocabulary USING (term)
UNION ALL
SELECT client_ip, window_start, (feature_no + (SELECT count(*) FROM path_vocabulary))::INTEGER, 'numeric', feature,
       (amount - mean) / scale
FROM window_counters JOIN feature_scaler USING (feature, feature_no)
