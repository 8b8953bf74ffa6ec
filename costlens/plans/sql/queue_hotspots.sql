WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', start_time))) AS hour, avg(queued_overload_time / 1000.0) AS avg_wait_seconds,
       max(queued_overload_time / 1000.0) AS max_wait_seconds, count(*) AS queries
FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND warehouse_name = 'DBT_PROD_WH'
GROUP BY 1 HAVING sum(queued_overload_time) > count(*) * 1000
