WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT CAST(timezone('UTC', start_time) AS DATE) AS run_date, count(*) AS runs,
       avg(bytes_scanned / 1e9) AS avg_gb, avg(total_elapsed_time / 1000.0) AS avg_seconds
FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND upper(query_type) = 'CREATE_TABLE_AS_SELECT'
  AND query_text ILIKE '%FCT\_ORDERS%' ESCAPE '\'
GROUP BY 1
