WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history)
SELECT query_id, nullif(regexp_extract(query_text, '(?i)CREATE.*TABLE.*\.([A-Z0-9_]+)', 1), '') AS model_name, partitions_scanned, partitions_total,
       (CASE WHEN (partitions_total) = 0 THEN NULL ELSE (sign((partitions_scanned * 100)::HUGEINT) * sign((partitions_total)::HUGEINT) * ((2 * abs((partitions_scanned * 100)::HUGEINT) * 10 + abs((partitions_total)::HUGEINT)) // (2 * abs((partitions_total)::HUGEINT))))::DOUBLE / 10 END) AS pct_scanned
FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND lower(execution_status) = 'success' AND query_text ILIKE '%create%table%' AND partitions_total > 100
  AND partitions_scanned * 2 > partitions_total
ORDER BY partitions_total DESC, query_id LIMIT 20
