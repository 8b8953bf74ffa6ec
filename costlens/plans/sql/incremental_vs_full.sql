WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history), t AS (SELECT *, json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.model') AS model, json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.materialized') AS materialized, json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.target') AS target, json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.invocation_id') AS invocation_id, CAST(json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.is_incremental') AS BOOLEAN) AS is_incremental FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND starts_with(query_tag, '{') AND lower(execution_status) = 'success'),
g AS (SELECT model, is_incremental, count(*) AS runs, sum(total_elapsed_time) AS ms, sum(bytes_scanned) AS b
      FROM t WHERE materialized = 'incremental' AND model IS NOT NULL GROUP BY ALL)
SELECT model, is_incremental, runs, (CASE WHEN (runs * 1000) = 0 THEN NULL ELSE (sign((ms)::HUGEINT) * sign((runs * 1000)::HUGEINT) * ((2 * abs((ms)::HUGEINT) * 100 + abs((runs * 1000)::HUGEINT)) // (2 * abs((runs * 1000)::HUGEINT))))::DOUBLE / 100 END) AS avg_seconds, (CASE WHEN (runs * 1000000000) = 0 THEN NULL ELSE (sign((b)::HUGEINT) * sign((runs * 1000000000)::HUGEINT) * ((2 * abs((b)::HUGEINT) * 100 + abs((runs * 1000000000)::HUGEINT)) // (2 * abs((runs * 1000000000)::HUGEINT))))::DOUBLE / 100 END) AS avg_gb FROM g
