WITH l AS (SELECT *, CAST(date_diff('day', event_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS days_late FROM app_events WHERE loaded_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00')
SELECT source_system, days_late, count(*) AS row_count FROM l GROUP BY ALL HAVING count(*) > 100
