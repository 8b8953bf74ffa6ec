WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history),
g AS (SELECT CAST(date_trunc('week', timezone('UTC', start_time)) AS DATE) AS week, nullif(regexp_extract(query_text, '(?i)CREATE.*TABLE.*\.([A-Z0-9_]+)', 1), '') AS model_name, sum(total_elapsed_time) AS ms, count(*) AS runs
      FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND lower(execution_status) = 'success' AND query_text ILIKE '%create%table%' GROUP BY ALL HAVING sum(total_elapsed_time) > 60000)
SELECT week, model_name, (CASE WHEN (60000) = 0 THEN NULL ELSE (sign((ms)::HUGEINT) * sign((60000)::HUGEINT) * ((2 * abs((ms)::HUGEINT) * 100 + abs((60000)::HUGEINT)) // (2 * abs((60000)::HUGEINT))))::DOUBLE / 100 END) AS total_minutes, runs FROM g
