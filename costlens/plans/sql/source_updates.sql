WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history),
n AS (SELECT nullif(regexp_extract(query_text, '(?i)INTO\s+([\w\.]+)', 1), '') AS table_name, end_time FROM qh
      WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success' AND database_name = 'RAW' AND upper(query_type) IN ('INSERT', 'COPY'))
SELECT table_name, max(end_time) AS last_update,
       (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(max(end_time))) / 3.6e9 AS hours_since, count(*) AS update_count
FROM n WHERE table_name IS NOT NULL GROUP BY 1
