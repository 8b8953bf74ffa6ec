WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history),
g AS (SELECT CASE WHEN query_text ILIKE '%--select%' THEN 'selective' WHEN query_text ILIKE '%dbt run%' THEN 'dbt run'
                  WHEN query_text ILIKE '%dbt test%' THEN 'dbt test' WHEN query_text ILIKE '%dbt compile%' THEN 'dbt compile'
                  ELSE 'ad hoc' END AS kind, count(*) AS query_count, sum(total_elapsed_time) AS ms
      FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success' AND (warehouse_name ILIKE '%dev%' OR user_name ILIKE '%dev%') GROUP BY 1)
SELECT kind, query_count, (CASE WHEN (60000) = 0 THEN NULL ELSE (sign((ms)::HUGEINT) * sign((60000)::HUGEINT) * ((2 * abs((ms)::HUGEINT) * 100 + abs((60000)::HUGEINT)) // (2 * abs((60000)::HUGEINT))))::DOUBLE / 100 END) AS total_minutes FROM g
