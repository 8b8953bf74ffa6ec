WITH c AS (
  SELECT DISTINCT table_name, col.column_name AS column_name, col.data_type AS data_type
  FROM (SELECT table_name, unnest(columns) AS col FROM relation_catalog
        WHERE table_schema = 'MARTS' AND deleted IS NULL)
  WHERE col.column_name LIKE '%_id'
)
SELECT table_name, column_name, data_type,
       (SELECT count(DISTINCT data_type) FROM c c2 WHERE c2.column_name = c.column_name) > 1 AS mixed_types
FROM c
