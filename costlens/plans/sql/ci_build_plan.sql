WITH RECURSIVE days AS (SELECT DISTINCT deployed_at FROM model_manifests ORDER BY 1 DESC LIMIT 2),
nodes AS (
  SELECT DISTINCT ON (deployed_at, node_id) *, list_sort(list_distinct(coalesce(tags, []))) AS tag_set FROM model_manifests),
now AS (SELECT * FROM nodes WHERE deployed_at = (SELECT max(deployed_at) FROM days)),
before AS (SELECT * FROM nodes WHERE deployed_at = (SELECT min(deployed_at) FROM days) AND (SELECT count(*) FROM days) = 2),
changed AS (
  SELECT n.node_id, CASE WHEN b.node_id IS NULL THEN 'new' ELSE 'modified' END AS reason
  FROM now n LEFT JOIN before b USING (node_id)
  WHERE b.node_id IS NULL OR (n.raw_code, n.macro_code, n.materialized, n.schema_name, n.tag_set)
        IS DISTINCT FROM (b.raw_code, b.macro_code, b.materialized, b.schema_name, b.tag_set)),
walk(node_id, depth) AS (
  SELECT node_id, 0 FROM changed
  UNION
  SELECT e.child_id, w.depth + 1 FROM walk w JOIN model_edges e ON e.parent_id = w.node_id JOIN now n ON n.node_id = e.child_id)
SELECT n.node_id, n.node_name, coalesce(c.reason, 'upstream') AS reason, CAST(min(w.depth) AS INTEGER) AS depth
FROM walk w JOIN now n USING (node_id) LEFT JOIN changed c USING (node_id) GROUP BY ALL
