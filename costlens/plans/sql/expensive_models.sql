WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history),
rows AS (
  SELECT nullif(regexp_extract(query_text, '(?i)CREATE.*TABLE.*\.([A-Z0-9_]+)', 1), '') AS model_name, warehouse_name, total_elapsed_time, bytes_scanned, rows_produced
  FROM qh
  WHERE start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND lower(execution_status) = 'success'
    AND (query_text ILIKE '%create%table%as%select%' OR query_text ILIKE '%create%or%replace%table%'
         OR query_text ILIKE '%merge%into%')
    AND query_text NOT ILIKE '%information_schema%' AND query_text NOT ILIKE '%account_usage%'
),
g AS (
  SELECT model_name, warehouse_name, count(*) AS run_count, sum(total_elapsed_time) AS ms,
         max(total_elapsed_time) AS max_ms, sum(bytes_scanned) AS b, sum(rows_produced) AS r
  FROM rows GROUP BY ALL HAVING sum(total_elapsed_time) > 60000
)
SELECT model_name, warehouse_name, run_count,
       (CASE WHEN (run_count * 1000) = 0 THEN NULL ELSE (sign((ms)::HUGEINT) * sign((run_count * 1000)::HUGEINT) * ((2 * abs((ms)::HUGEINT) * 10 + abs((run_count * 1000)::HUGEINT)) // (2 * abs((run_count * 1000)::HUGEINT))))::DOUBLE / 10 END) AS avg_seconds,
       (CASE WHEN (1000) = 0 THEN NULL ELSE (sign((max_ms)::HUGEINT) * sign((1000)::HUGEINT) * ((2 * abs((max_ms)::HUGEINT) * 10 + abs((1000)::HUGEINT)) // (2 * abs((1000)::HUGEINT))))::DOUBLE / 10 END) AS max_seconds,
       (CASE WHEN (60000) = 0 THEN NULL ELSE (sign((ms)::HUGEINT) * sign((60000)::HUGEINT) * ((2 * abs((ms)::HUGEINT) * 10 + abs((60000)::HUGEINT)) // (2 * abs((60000)::HUGEINT))))::DOUBLE / 10 END) AS total_minutes,
       (CASE WHEN (run_count * 1000000000) = 0 THEN NULL ELSE (sign((b)::HUGEINT) * sign((run_count * 1000000000)::HUGEINT) * ((2 * abs((b)::HUGEINT) * 100 + abs((run_count * 1000000000)::HUGEINT)) // (2 * abs((run_count * 1000000000)::HUGEINT))))::DOUBLE / 100 END) AS avg_gb_scanned,
       (CASE WHEN (run_count) = 0 THEN NULL ELSE (sign((r)::HUGEINT) * sign((run_count)::HUGEINT) * ((2 * abs((r)::HUGEINT) * 1 + abs((run_count)::HUGEINT)) // (2 * abs((run_count)::HUGEINT))))::DOUBLE / 1 END) AS avg_rows_produced
FROM g
ORDER BY total_minutes DESC, ms DESC, model_name ASC NULLS LAST, warehouse_name ASC NULLS LAST
LIMIT 20
