WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT query_id, start_time, bytes_scanned / 1e9 AS gb_scanned, rows_produced,
       total_elapsed_time / 1000.0 AS seconds
FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND upper(query_type) = 'CREATE_TABLE_AS_SELECT'
  AND query_text ILIKE '%FCT\_ORDERS%' ESCAPE '\'
ORDER BY start_time DESC, query_id LIMIT 20
