WITH RECURSIVE results AS (
  SELECT DISTINCT ON (check_name, run_id) *, coalesce(status IN ('fail', 'error'), false) AS fails
  FROM check_results WHERE status IS DISTINCT FROM 'skipped' AND table_id IS NOT NULL),
tails AS (
  SELECT *, count_if(NOT fails) OVER (PARTITION BY table_id, check_name ORDER BY started_at DESC, run_id DESC) AS fine_since FROM results),
checks AS (SELECT table_id, check_name, min(started_at) AS since FROM tails WHERE fine_since = 0 GROUP BY ALL),
failing AS (SELECT table_id, count(*) AS failing_checks, min(since) AS failing_since FROM checks GROUP BY table_id),
walk(table_id, above, distance) AS (
  SELECT table_id, table_id, 0 FROM failing
  UNION
  SELECT walk.table_id, parent_id, distance + 1 FROM walk JOIN model_edges ON child_id = above)
SELECT f.*, (SELECT CAST(min(distance) AS INTEGER) FROM walk w JOIN failing o ON o.table_id = w.above
             WHERE w.table_id = f.table_id AND w.above <> f.table_id) AS upstream_distance
FROM failing f
