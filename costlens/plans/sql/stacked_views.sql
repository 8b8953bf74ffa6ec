WITH RECURSIVE live AS (
  SELECT table_id, bool_or(coalesce(table_type = 'VIEW', false)) AS is_view FROM relation_catalog WHERE deleted IS NULL GROUP BY table_id),
reads AS (
  SELECT DISTINCT c.table_id AS reader, p.table_id AS source, p.is_view
  FROM model_edges JOIN live c ON c.table_id = child_id AND c.is_view JOIN live p ON p.table_id = parent_id
  WHERE parent_id <> child_id),
runs(table_id, view_id) AS (
  SELECT DISTINCT reader, reader FROM reads WHERE is_view
  UNION
  SELECT runs.table_id, source FROM runs JOIN reads ON reader = view_id AND is_view)
SELECT table_id, count(DISTINCT view_id) AS views_run, count(DISTINCT source) AS tables_read
FROM runs LEFT JOIN reads ON reader = view_id AND NOT is_view GROUP BY table_id
