WITH l AS (SELECT *, CAST(date_diff('day', event_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS days_late FROM app_events WHERE loaded_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00'),
g AS (SELECT days_late, count(*) AS row_count FROM l GROUP BY 1),
c AS (SELECT days_late, row_count, sum(row_count) OVER (ORDER BY days_late) AS cumulative_count,
             sum(row_count) OVER () AS total FROM g)
SELECT days_late, row_count, (CASE WHEN (total) = 0 THEN NULL ELSE (sign((row_count * 100)::HUGEINT) * sign((total)::HUGEINT) * ((2 * abs((row_count * 100)::HUGEINT) * 100 + abs((total)::HUGEINT)) // (2 * abs((total)::HUGEINT))))::DOUBLE / 100 END) AS pct, cumulative_count::BIGINT AS cumulative_count,
       (CASE WHEN (total) = 0 THEN NULL ELSE (sign((cumulative_count * 100)::HUGEINT) * sign((total)::HUGEINT) * ((2 * abs((cumulative_count * 100)::HUGEINT) * 100 + abs((total)::HUGEINT)) // (2 * abs((total)::HUGEINT))))::DOUBLE / 100 END) AS cumulative_pct FROM c
