WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT query_id, start_time,
       CASE WHEN query_text ILIKE '%merge%' THEN 'incremental'
            WHEN query_text ILIKE '%create%or replace%' THEN 'full_refresh' ELSE 'unknown' END AS run_type,
       total_elapsed_time / 1000.0 AS seconds, bytes_scanned / 1e9 AS gb_scanned
FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success'
  AND upper(query_type) IN ('CREATE_TABLE_AS_SELECT', 'MERGE') AND query_text ILIKE '%FCT\_ORDERS%' ESCAPE '\'
ORDER BY start_time DESC, query_id LIMIT 20
