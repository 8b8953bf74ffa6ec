WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT query_id, start_time, nullif(regexp_extract(query_text, '(?i)CREATE.*TABLE.*\.([A-Z0-9_]+)', 1), '') AS model_name, total_elapsed_time / 60000.0 AS minutes,
       bytes_scanned / 1e9 AS gb_scanned, rows_produced, warehouse_name, warehouse_size
FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success' AND query_text ILIKE '%create%table%'
ORDER BY total_elapsed_time DESC, query_id LIMIT 20
