WITH statements AS (
  SELECT DISTINCT ON (query_id) query_id, start_time, total_elapsed_time, upper(query_type) <> 'SELECT' AS builds,
         regexp_extract_all(lower(query_text), '[\p{L}\p{N}_.]+') AS names
  FROM query_history
  WHERE lower(execution_status) = 'success' AND upper(query_type) IN ('CREATE_TABLE_AS_SELECT', 'MERGE', 'SELECT')),
places AS (SELECT * EXCLUDE (names), unnest(names) AS name, generate_subscripts(names, 1) AS place FROM statements),
named AS (
  SELECT query_id, start_time, total_elapsed_time, builds, table_id, min(place) AS place
  FROM places JOIN relation_catalog ON deleted IS NULL AND name = lower(concat_ws('.', table_catalog, table_schema, table_name))
  GROUP BY ALL),
used AS (SELECT *, builds AND place = min(place) OVER (PARTITION BY query_id) AS built FROM named)
SELECT table_id, count_if(built) AS builds, sum(total_elapsed_time) FILTER (built) / 60000.0::DOUBLE AS build_minutes,
       count_if(NOT built) AS reads, max(start_time) FILTER (NOT built) AS last_read, count_if(NOT built) = 0 AS unread
FROM used GROUP BY table_id HAVING count_if(built) > 0
