WITH d AS (SELECT event_date, count(*) AS n FROM app_events WHERE event_date >= DATE '2026-12-02' GROUP BY 1),
a AS (SELECT sum(n) / count(*) AS avg_daily_rows FROM d)
SELECT w AS lookback_days, avg_daily_rows, avg_daily_rows * w AS rows_reprocessed
FROM a, (VALUES (1), (3), (7)) v(w) WHERE avg_daily_rows IS NOT NULL
