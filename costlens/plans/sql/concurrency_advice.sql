WITH q AS (
  SELECT DISTINCT ON (query_id) * FROM query_history
  WHERE warehouse_name IS NOT NULL AND end_time > start_time
),
steps AS (
  SELECT warehouse_name, start_time AS moment, 1 AS step FROM q
  UNION ALL SELECT warehouse_name, end_time, -1 FROM q
),
running AS (
  SELECT warehouse_name, sum(step) OVER (PARTITION BY warehouse_name ORDER BY moment) AS n FROM steps
),
peaks AS (SELECT warehouse_name, max(n)::BIGINT AS peak_concurrency FROM running GROUP BY warehouse_name),
sizes AS (
  SELECT DISTINCT ON (warehouse_name) warehouse_name, warehouse_size
  FROM (SELECT warehouse_name, warehouse_size, count(*) AS n FROM q WHERE warehouse_size IS NOT NULL GROUP BY ALL)
  ORDER BY warehouse_name, n DESC, warehouse_size
),
threads(warehouse_size, min_threads, max_threads) AS (
  VALUES ('X-Small', 1, 2), ('Small', 2, 4), ('Medium', 4, 8), ('Large', 8, 16), ('X-Large', 16, 24)
)
SELECT warehouse_name, warehouse_size, min_threads, max_threads, peak_concurrency,
       CASE WHEN max_threads IS NULL THEN NULL WHEN peak_concurrency > max_threads THEN 'too_many'
            WHEN peak_concurrency < min_threads THEN 'too_few' ELSE 'fits' END AS verdict
FROM peaks LEFT JOIN sizes USING (warehouse_name) LEFT JOIN threads USING (warehouse_size)
