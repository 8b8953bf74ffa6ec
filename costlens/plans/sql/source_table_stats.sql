SELECT table_id, table_catalog, table_schema, table_name, row_count, bytes, last_altered
FROM relation_catalog WHERE deleted IS NULL
