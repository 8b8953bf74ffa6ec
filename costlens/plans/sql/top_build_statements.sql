WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT query_id, query_text, total_elapsed_time / 60000.0 AS minutes, bytes_scanned / 1e9 AS gb_scanned,
       warehouse_name
FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND query_text LIKE '%CREATE%TABLE%'
ORDER BY total_elapsed_time DESC, query_id LIMIT 20
