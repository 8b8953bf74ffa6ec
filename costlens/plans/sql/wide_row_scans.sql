WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT query_id, nullif(regexp_extract(query_text, '(?i)CREATE.*TABLE.*\.([A-Z0-9_]+)', 1), '') AS model_name, rows_produced, (CASE WHEN (rows_produced) = 0 THEN NULL ELSE (sign((bytes_scanned)::HUGEINT) * sign((rows_produced)::HUGEINT) * ((2 * abs((bytes_scanned)::HUGEINT) * 1 + abs((rows_produced)::HUGEINT)) // (2 * abs((rows_produced)::HUGEINT))))::DOUBLE / 1 END) AS bytes_per_row
FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success' AND query_text ILIKE '%create%table%' AND rows_produced > 100000
  AND bytes_scanned > rows_produced * 10000
ORDER BY bytes_per_row DESC, query_id LIMIT 20
