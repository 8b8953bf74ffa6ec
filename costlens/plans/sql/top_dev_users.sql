WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history),
g AS (SELECT user_name, count(*) AS query_count, sum(total_elapsed_time) AS ms FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success' AND (warehouse_name ILIKE '%dev%' OR user_name ILIKE '%dev%') GROUP BY 1)
SELECT user_name, query_count, (CASE WHEN (60000) = 0 THEN NULL ELSE (sign((ms)::HUGEINT) * sign((60000)::HUGEINT) * ((2 * abs((ms)::HUGEINT) * 100 + abs((60000)::HUGEINT)) // (2 * abs((60000)::HUGEINT))))::DOUBLE / 100 END) AS total_minutes, (CASE WHEN (query_count * 1000) = 0 THEN NULL ELSE (sign((ms)::HUGEINT) * sign((query_count * 1000)::HUGEINT) * ((2 * abs((ms)::HUGEINT) * 100 + abs((query_count * 1000)::HUGEINT)) // (2 * abs((query_count * 1000)::HUGEINT))))::DOUBLE / 100 END) AS avg_seconds
FROM g ORDER BY total_minutes DESC, user_name ASC NULLS LAST LIMIT 20
