WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', start_time))) AS hour, count(*) AS queries, sum(total_elapsed_time) / 60000.0 AS minutes,
       sum(bytes_scanned) / 1e12 AS tb_scanned
FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND warehouse_name = 'TRANSFORMING_WH' GROUP BY 1
