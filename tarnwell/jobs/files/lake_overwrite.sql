SELECT DISTINCT * FROM web_visits WHERE event_time IS NOT NULL
