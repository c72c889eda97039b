SELECT DISTINCT ON (event_id) * FROM gateway_events
