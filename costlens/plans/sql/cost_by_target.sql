WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history), t AS (SELECT *, json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.model') AS model, json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.materialized') AS materialized, json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.target') AS target, json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.invocation_id') AS invocation_id, CAST(json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.is_incremental') AS BOOLEAN) AS is_incremental FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND starts_with(query_tag, '{') AND lower(execution_status) = 'success'),
g AS (SELECT target, count(*) AS query_count, sum(total_elapsed_time) AS ms, sum(bytes_scanned) AS b FROM t GROUP BY 1)
SELECT target, query_count, (CASE WHEN (3600000) = 0 THEN NULL ELSE (sign((ms)::HUGEINT) * sign((3600000)::HUGEINT) * ((2 * abs((ms)::HUGEINT) * 100 + abs((3600000)::HUGEINT)) // (2 * abs((3600000)::HUGEINT))))::DOUBLE / 100 END) AS total_hours, (CASE WHEN (1000000000000) = 0 THEN NULL ELSE (sign((b)::HUGEINT) * sign((1000000000000)::HUGEINT) * ((2 * abs((b)::HUGEINT) * 100 + abs((1000000000000)::HUGEINT)) // (2 * abs((1000000000000)::HUGEINT))))::DOUBLE / 100 END) AS tb_scanned FROM g
