SELECT * FROM app_events WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC, user_id DESC NULLS LAST, event_type DESC NULLS LAST, event_properties DESC NULLS LAST, event_timestamp DESC NULLS LAST, event_date DESC NULLS LAST, source_system DESC NULLS LAST, loaded_at DESC NULLS LAST) = 1
