WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history),
n AS (SELECT bytes_scanned FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success' AND query_text ILIKE '%create%table%' AND query_text ILIKE '%FCT\_ORDERS%' ESCAPE '\'
      ORDER BY start_time DESC, query_id LIMIT 10)
SELECT count(*) AS runs, avg(bytes_scanned) / max(bytes_scanned) AS ratio,
       count(*) >= 3 AND coalesce(avg(bytes_scanned) / max(bytes_scanned) > 0.5, false) AS failed
FROM n
