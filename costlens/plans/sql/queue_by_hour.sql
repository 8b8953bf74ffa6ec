WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history),
g AS (SELECT warehouse_name, timezone('UTC', date_trunc('hour', timezone('UTC', start_time))) AS hour, count(*) AS queries,
             count(*) FILTER (WHERE queued_overload_time > 0) AS queued, sum(queued_overload_time) AS ms
      FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success'
        AND (query_text ILIKE '%dbt%' OR warehouse_name ILIKE '%dbt%' OR warehouse_name ILIKE '%transform%')
      GROUP BY ALL HAVING queued > 0)
SELECT warehouse_name, hour, queries, queued, (CASE WHEN (queries * 1000) = 0 THEN NULL ELSE (sign((ms)::HUGEINT) * sign((queries * 1000)::HUGEINT) * ((2 * abs((ms)::HUGEINT) * 100 + abs((queries * 1000)::HUGEINT)) // (2 * abs((queries * 1000)::HUGEINT))))::DOUBLE / 100 END) AS avg_wait_seconds FROM g
