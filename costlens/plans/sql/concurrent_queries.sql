WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history),
r AS (SELECT query_id, warehouse_name, start_time, end_time FROM qh
      WHERE start_time >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND lower(execution_status) = 'success' AND warehouse_name ILIKE '%dbt%' AND end_time IS NOT NULL)
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', q.start_time))) AS minute, count(DISTINCT p.query_id) AS concurrent
FROM r q JOIN r p ON q.warehouse_name = p.warehouse_name AND p.start_time <= q.start_time AND q.start_time <= p.end_time
GROUP BY 1 ORDER BY concurrent DESC, minute LIMIT 20
