WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT query_tag, count(*) AS query_count, sum(total_elapsed_time) / 60000.0 AS total_minutes,
       sum(bytes_scanned) / 1e12 AS tb_scanned
FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND query_tag IS NOT NULL GROUP BY 1
