WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT warehouse_name, avg(queued_overload_time / 1000.0) AS avg_wait_seconds,
       max(queued_overload_time / 1000.0) AS max_wait_seconds, count(*) AS queued_count
FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND queued_overload_time > 0 AND warehouse_name LIKE '%DBT%'
GROUP BY 1
