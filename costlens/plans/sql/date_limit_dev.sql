SELECT * FROM app_events WHERE event_timestamp >= TIMESTAMPTZ '2026-12-02 00:00:00+00'
