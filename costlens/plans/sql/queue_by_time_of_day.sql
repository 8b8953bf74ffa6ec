WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history),
g AS (SELECT CAST(hour(timezone('UTC', start_time)) AS INTEGER) AS hour_of_day, warehouse_name, count(*) AS queries,
             count(*) FILTER (WHERE queued_overload_time > 0) AS queued, sum(queued_overload_time) AS ms
      FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND queued_overload_time > 0 AND warehouse_name IS NOT NULL GROUP BY ALL)
SELECT hour_of_day, warehouse_name, queries, queued, (CASE WHEN (queries * 1000) = 0 THEN NULL ELSE (sign((ms)::HUGEINT) * sign((queries * 1000)::HUGEINT) * ((2 * abs((ms)::HUGEINT) * 100 + abs((queries * 1000)::HUGEINT)) // (2 * abs((queries * 1000)::HUGEINT))))::DOUBLE / 100 END) AS avg_wait_seconds FROM g
