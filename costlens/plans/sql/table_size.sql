SELECT table_id, row_count, bytes / 1e9 AS gb, deleted FROM relation_catalog
WHERE table_schema = 'MARTS' AND table_name = 'FCT_ORDERS'
