WITH tagged AS (
  SELECT DISTINCT ON (query_id) *, CASE WHEN starts_with(query_tag, '{') AND json_valid(query_tag) THEN query_tag END AS tag
  FROM query_history
  WHERE start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND lower(execution_status) = 'success'
    AND upper(query_type) IN ('CREATE_TABLE_AS_SELECT', 'MERGE')),
builds AS (SELECT *, json_extract_string(tag, '$.model') AS model FROM tagged),
found AS (
  SELECT model, total_elapsed_time AS ms, unnest([
    CASE WHEN bytes_spilled_to_local_storage > 0 OR bytes_spilled_to_remote_storage > 0 THEN 'spill' END,
    CASE WHEN partitions_total > 100 AND partitions_scanned > partitions_total / 2 THEN 'poor_pruning' END,
    CASE WHEN rows_produced > 100000 AND bytes_scanned / rows_produced > 10000 THEN 'wide_rows' END,
    CASE WHEN queued_overload_time > 0 THEN 'queued' END,
    CASE WHEN json_extract_string(tag, '$.materialized') = 'incremental'
          AND json_extract_string(tag, '$.is_incremental') = 'false' THEN 'full_rebuild' END]) AS issue
  FROM builds WHERE model IS NOT NULL),
total AS (SELECT model, sum(total_elapsed_time) AS all_ms FROM builds GROUP BY model)
SELECT model, issue, count(*) AS affected_runs, sum(ms) / 60000.0::DOUBLE AS affected_minutes,
       sum(ms)::DOUBLE / nullif(any_value(all_ms), 0) AS share
FROM found JOIN total USING (model) WHERE issue IS NOT NULL GROUP BY model, issue
