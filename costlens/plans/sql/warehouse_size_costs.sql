WITH rates(warehouse_size, rate) AS (
  VALUES ('X-Small', 1), ('Small', 2), ('Medium', 4), ('Large', 8), ('X-Large', 16), ('2X-Large', 32)),
tagged AS (
  SELECT DISTINCT ON (query_id) *, CASE WHEN json_valid(query_tag) THEN query_tag END AS tag FROM query_history
  WHERE lower(execution_status) = 'success' AND upper(query_type) IN ('CREATE_TABLE_AS_SELECT', 'MERGE')),
builds AS (
  SELECT json_extract_string(tag, '$.model') AS model, warehouse_size, total_elapsed_time - queued_overload_time AS ms, rate,
         CASE WHEN json_type(tag, '$.is_incremental') = 'BOOLEAN'
              THEN json_extract_string(tag, '$.is_incremental') = 'true' END AS is_incremental
  FROM tagged JOIN rates USING (warehouse_size) WHERE json_extract_string(tag, '$.target') = 'prod'),
costs AS (
  SELECT model, is_incremental, warehouse_size, count(*) AS runs, avg(ms) / 1000 AS avg_seconds,
         sum(ms * rate)::DOUBLE / count(ms) / 3600000 AS avg_credits
  FROM builds WHERE model IS NOT NULL GROUP BY ALL)
SELECT *, coalesce(avg_credits = min(avg_credits) OVER (PARTITION BY model, is_incremental), false) AS cheapest FROM costs
