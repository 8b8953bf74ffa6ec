WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT query_id, user_name, warehouse_name, start_time, bytes_scanned FROM qh
WHERE start_time BETWEEN TIMESTAMPTZ '2026-12-01 00:00:00+00' AND TIMESTAMPTZ '2026-12-02 00:00:00+00'
ORDER BY bytes_scanned DESC, query_id LIMIT 20
