SELECT user_id, count(*) AS event_count FROM app_events WHERE event_type = 'purchase' GROUP BY 1
