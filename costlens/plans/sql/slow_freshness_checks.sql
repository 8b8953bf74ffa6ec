WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT query_id, query_text, total_elapsed_time, warehouse_name FROM qh
WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success' AND query_text ILIKE '%max(%loaded%'
ORDER BY total_elapsed_time DESC, query_id LIMIT 20
