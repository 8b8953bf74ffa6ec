WITH l AS (SELECT *, CAST(date_diff('day', event_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS days_late FROM app_events WHERE loaded_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00'),
g AS (SELECT CAST(date_trunc('week', timezone('UTC', loaded_at)) AS DATE) AS load_week, count(*) AS total_rows, count(*) FILTER (WHERE days_late > 3) AS missed_rows
      FROM l GROUP BY 1)
SELECT load_week, total_rows, missed_rows, (CASE WHEN (total_rows) = 0 THEN NULL ELSE (sign((missed_rows * 100)::HUGEINT) * sign((total_rows)::HUGEINT) * ((2 * abs((missed_rows * 100)::HUGEINT) * 1000 + abs((total_rows)::HUGEINT)) // (2 * abs((total_rows)::HUGEINT))))::DOUBLE / 1000 END) AS pct_missed FROM g
