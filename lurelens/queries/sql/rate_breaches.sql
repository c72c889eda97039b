WITH breaches AS (
    SELECT width_seconds, client_ip, time_bucket(to_seconds(width_seconds), ts) AS window_start, count(*) AS requests
    FROM access_requests, (VALUES (10, 100), (60, 300)) AS limits (width_seconds, allowed)
    GROUP BY width_seconds, allowed, client_ip, window_start
    HAVING count(*) > allowed
), gaps AS (
    SELECT *, lag(window_start) OVER client IS DISTINCT FROM window_start - to_seconds(width_seconds) AS opens
    FROM breaches
    WINDOW client AS (PARTITION BY width_seconds, client_ip ORDER BY window_start)
), streaks AS (
    SELECT * EXCLUDE (opens), max(window_start) FILTER (opens) OVER client AS streak_start
    FROM gaps
    WINDOW client AS (PARTITION BY width_seconds, client_ip ORDER BY window_start)
)
SELECT *, count(*) OVER (PARTITION BY width_seconds, client_ip, streak_start) AS streak_length,
       date_diff('second', streak_start, window_start) // width_seconds + 1 AS streak_position,
       streak_position >= 5 AS escalate
FROM streaks
