WITH builds AS (
  SELECT DISTINCT ON (query_id) query_id, start_time, bytes_scanned,
         CASE WHEN query_tag LIKE '{%' AND json_valid(query_tag) THEN query_tag END AS tag
  FROM query_history
  WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success'
    AND query_text ILIKE '%create%table%'
),
ranked AS (
  SELECT tag ->> 'model' AS model, bytes_scanned,
         row_number() OVER (PARTITION BY tag ->> 'model' ORDER BY start_time DESC, query_id) AS place
  FROM builds WHERE tag ->> 'materialized' = 'incremental' AND tag ->> 'model' IS NOT NULL
)
SELECT model, count(*) AS builds, avg(bytes_scanned) AS avg_bytes, max(bytes_scanned) AS max_bytes,
       max(bytes_scanned) > 1000000000 AND avg(bytes_scanned) > max(bytes_scanned) / 2 AS failed
FROM ranked WHERE place <= 5 GROUP BY model
