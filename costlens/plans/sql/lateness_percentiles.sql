WITH l AS (SELECT *, CAST(date_diff('day', event_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS days_late FROM app_events WHERE loaded_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00')
SELECT quantile_cont(days_late, 0.95) AS p95, quantile_cont(days_late, 0.99) AS p99,
       quantile_cont(days_late, 0.999) AS p999, max(days_late) AS max_days_late,
       CAST(ceil(quantile_cont(days_late, 0.99)) AS INTEGER) AS recommended_lookback_days
FROM l
