WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history),
g AS (SELECT CAST(date_trunc('week', timezone('UTC', start_time)) AS DATE) AS week, warehouse_name, sum(total_elapsed_time) AS ms, count(*) AS query_count
      FROM qh WHERE start_time >= TIMESTAMPTZ '2026-10-03 00:00:00+00' AND lower(execution_status) = 'success' AND warehouse_name IS NOT NULL GROUP BY ALL)
SELECT week, warehouse_name, (CASE WHEN (3600000) = 0 THEN NULL ELSE (sign((ms)::HUGEINT) * sign((3600000)::HUGEINT) * ((2 * abs((ms)::HUGEINT) * 100 + abs((3600000)::HUGEINT)) // (2 * abs((3600000)::HUGEINT))))::DOUBLE / 100 END) AS compute_hours, query_count,
       (CASE WHEN (query_count * 1000) = 0 THEN NULL ELSE (sign((ms)::HUGEINT) * sign((query_count * 1000)::HUGEINT) * ((2 * abs((ms)::HUGEINT) * 100 + abs((query_count * 1000)::HUGEINT)) // (2 * abs((query_count * 1000)::HUGEINT))))::DOUBLE / 100 END) AS avg_seconds FROM g
