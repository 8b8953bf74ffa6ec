SELECT table_id, table_schema, table_name, row_count, (CASE WHEN (1000000000) = 0 THEN NULL ELSE (sign((bytes)::HUGEINT) * sign((1000000000)::HUGEINT) * ((2 * abs((bytes)::HUGEINT) * 100 + abs((1000000000)::HUGEINT)) // (2 * abs((1000000000)::HUGEINT))))::DOUBLE / 100 END) AS gb, last_altered
FROM relation_catalog WHERE table_catalog = 'ANALYTICS' AND deleted IS NULL
ORDER BY bytes DESC NULLS LAST, table_id LIMIT 50
