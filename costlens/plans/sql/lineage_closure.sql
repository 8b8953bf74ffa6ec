WITH RECURSIVE e AS (SELECT DISTINCT parent_id, child_id FROM model_edges),
walk(node_id, depth) AS (
  SELECT * FROM (VALUES (1::BIGINT, 0), (2, 0), (3, 0), (4, 0), (5, 0)) s(node_id, depth)
  UNION
  SELECT e.child_id, w.depth + 1 FROM walk w JOIN e ON e.parent_id = w.node_id
)
SELECT node_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1
