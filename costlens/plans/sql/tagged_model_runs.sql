WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history), t AS (SELECT *, json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.model') AS model, json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.materialized') AS materialized, json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.target') AS target, json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.invocation_id') AS invocation_id, CAST(json_extract_string(CASE WHEN json_valid(query_tag) THEN query_tag END, '$.is_incremental') AS BOOLEAN) AS is_incremental FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND starts_with(query_tag, '{') )
SELECT model, materialized, count(*) AS runs, avg(total_elapsed_time / 1000.0) AS avg_seconds FROM t GROUP BY ALL
