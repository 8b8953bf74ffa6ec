WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history),
m AS (
  SELECT nullif(regexp_extract(query_text, '(?i)MERGE INTO.*\.([A-Z0-9_]+)', 1), '') AS model_name, count(*) AS merge_runs, sum(bytes_scanned) AS scanned
  FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success' AND upper(query_type) = 'MERGE'
  GROUP BY 1 HAVING model_name IS NOT NULL
),
t AS (
  SELECT upper(table_name) AS upper_name, bytes FROM relation_catalog
  WHERE deleted IS NULL AND table_schema = 'MARTS' AND bytes > 1000000000
)
SELECT model_name, merge_runs, bytes / 1e9 AS table_gb,
       (CASE WHEN (merge_runs * bytes) = 0 THEN NULL ELSE (sign((scanned)::HUGEINT) * sign((merge_runs * bytes)::HUGEINT) * ((2 * abs((scanned)::HUGEINT) * 100 + abs((merge_runs * bytes)::HUGEINT)) // (2 * abs((merge_runs * bytes)::HUGEINT))))::DOUBLE / 100 END) AS avg_scan_ratio,
       CASE WHEN scanned::HUGEINT * 10 > merge_runs::HUGEINT * bytes * 8 THEN 'not_incremental'
            WHEN scanned::HUGEINT * 10 > merge_runs::HUGEINT * bytes * 3 THEN 'partial' ELSE 'good' END AS status
FROM m JOIN t ON upper(m.model_name) = t.upper_name
