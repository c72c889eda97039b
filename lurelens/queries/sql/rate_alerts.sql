SELECT width_seconds, client_ip, window_start, requests, escalate FROM rate_breaches
