SELECT user_id, event_type, event_id, event_timestamp, loaded_at FROM app_events WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, event_type ORDER BY event_timestamp, event_id, loaded_at, event_id DESC NULLS LAST, event_properties DESC NULLS LAST, event_timestamp DESC NULLS LAST, event_date DESC NULLS LAST, source_system DESC NULLS LAST, loaded_at DESC NULLS LAST) = 1
