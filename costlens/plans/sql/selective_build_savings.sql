WITH qh AS (SELECT DISTINCT ON (query_id) * FROM query_history),
g AS (SELECT count(*) AS total_builds, count(*) FILTER (WHERE query_text ILIKE '%--select%') AS selective_builds,
             count(*) FILTER (WHERE NOT query_text ILIKE '%--select%') AS full_builds, sum(total_elapsed_time) AS ms
      FROM qh WHERE start_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND warehouse_name ILIKE '%dev%' AND query_text ILIKE '%create%table%')
SELECT total_builds, selective_builds, full_builds, (CASE WHEN (total_builds) = 0 THEN NULL ELSE (sign((full_builds * 100)::HUGEINT) * sign((total_builds)::HUGEINT) * ((2 * abs((full_builds * 100)::HUGEINT) * 10 + abs((total_builds)::HUGEINT)) // (2 * abs((total_builds)::HUGEINT))))::DOUBLE / 10 END) AS pct_full,
       (CASE WHEN (60000 * 20 * total_builds) = 0 THEN NULL ELSE (sign((ms * 19 * full_builds)::HUGEINT) * sign((60000 * 20 * total_builds)::HUGEINT) * ((2 * abs((ms * 19 * full_builds)::HUGEINT) * 10 + abs((60000 * 20 * total_builds)::HUGEINT)) // (2 * abs((60000 * 20 * total_builds)::HUGEINT))))::DOUBLE / 10 END) AS potential_savings_minutes
FROM g
