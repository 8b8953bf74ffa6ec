WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history),
w AS (SELECT CAST(date_trunc('week', timezone('UTC', start_time)) AS DATE) AS week, warehouse_name, sum(total_elapsed_time) AS ms
      FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND warehouse_name IS NOT NULL GROUP BY ALL)
SELECT c.week, c.warehouse_name, c.ms / 3.6e6 AS hours, p.ms / 3.6e6 AS previous_hours,
       (CASE WHEN (3600000) = 0 THEN NULL ELSE (sign((c.ms - coalesce(p.ms, 0))::HUGEINT) * sign((3600000)::HUGEINT) * ((2 * abs((c.ms - coalesce(p.ms, 0))::HUGEINT) * 100 + abs((3600000)::HUGEINT)) // (2 * abs((3600000)::HUGEINT))))::DOUBLE / 100 END) AS change,
       (CASE WHEN (p.ms) = 0 THEN NULL ELSE (sign(((c.ms - coalesce(p.ms, 0)) * 100)::HUGEINT) * sign((p.ms)::HUGEINT) * ((2 * abs(((c.ms - coalesce(p.ms, 0)) * 100)::HUGEINT) * 10 + abs((p.ms)::HUGEINT)) // (2 * abs((p.ms)::HUGEINT))))::DOUBLE / 10 END) AS pct_change
FROM w c LEFT JOIN w p ON p.warehouse_name = c.warehouse_name AND p.week = c.week - INTERVAL 7 DAY
WHERE c.week >= DATE '2026-12-18'
ORDER BY abs(c.ms - coalesce(p.ms, 0)) DESC, c.week, c.warehouse_name
