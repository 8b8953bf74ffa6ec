WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT query_id, nullif(regexp_extract(query_text, '(?i)CREATE.*TABLE.*\.([A-Z0-9_]+)', 1), '') AS model_name, bytes_scanned / 1e9 AS gb_scanned, rows_produced,
       (CASE WHEN (rows_produced * 1000) = 0 THEN NULL ELSE (sign((bytes_scanned)::HUGEINT) * sign((rows_produced * 1000)::HUGEINT) * ((2 * abs((bytes_scanned)::HUGEINT) * 100 + abs((rows_produced * 1000)::HUGEINT)) // (2 * abs((rows_produced * 1000)::HUGEINT))))::DOUBLE / 100 END) AS gb_per_million_rows
FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success' AND query_text ILIKE '%create%table%' AND rows_produced > 0 AND bytes_scanned > 1000000000
ORDER BY gb_per_million_rows DESC, query_id LIMIT 20
