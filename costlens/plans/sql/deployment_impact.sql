WITH times AS (
  SELECT deployed_at, lag(deployed_at) OVER (ORDER BY deployed_at) AS previous, lead(deployed_at) OVER (ORDER BY deployed_at) AS next
  FROM (SELECT DISTINCT deployed_at FROM model_manifests WHERE deployed_at IS NOT NULL)),
nodes AS (SELECT DISTINCT ON (node_id, deployed_at) * FROM model_manifests),
changes AS (
  SELECT n.deployed_at, n.node_id, n.node_name, previous, next
  FROM nodes n JOIN times USING (deployed_at) JOIN nodes o ON o.node_id = n.node_id AND o.deployed_at = previous
  WHERE (n.raw_code, n.macro_code, n.materialized) IS DISTINCT FROM (o.raw_code, o.macro_code, o.materialized)),
tagged AS (
  SELECT DISTINCT ON (query_id) *, CASE WHEN json_valid(query_tag) THEN query_tag END AS tag FROM query_history
  WHERE lower(execution_status) = 'success' AND upper(query_type) IN ('CREATE_TABLE_AS_SELECT', 'MERGE')),
builds AS (SELECT *, json_extract_string(tag, '$.model') AS model FROM tagged WHERE json_extract_string(tag, '$.target') = 'prod'),
sums AS (
  SELECT c.deployed_at, c.node_id,
         count(model) FILTER (start_time < c.deployed_at) AS runs_before, count(model) FILTER (start_time >= c.deployed_at) AS runs_after,
         avg(total_elapsed_time) FILTER (start_time < c.deployed_at) / 1000 AS seconds_before,
         avg(total_elapsed_time) FILTER (start_time >= c.deployed_at) / 1000 AS seconds_after,
         avg(bytes_scanned) FILTER (start_time < c.deployed_at) AS bytes_before,
         avg(bytes_scanned) FILTER (start_time >= c.deployed_at) AS bytes_after
  FROM changes c LEFT JOIN builds ON model = node_name AND start_time >= previous AND (next IS NULL OR start_time < next)
  GROUP BY ALL)
SELECT *, seconds_after / nullif(seconds_before, 0) AS time_ratio FROM sums
