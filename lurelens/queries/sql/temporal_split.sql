WITH marked AS (
    SELECT client_ip, window_start,
           if(row_number() OVER (ORDER BY window_start, client_ip) <= count(*) OVER () * 4 // 5, 'train', 'test')
               AS split
    FROM window_features
)
SELECT *, min(window_start) FILTER (split = 'test') OVER () AS cutoff_time FROM marked
