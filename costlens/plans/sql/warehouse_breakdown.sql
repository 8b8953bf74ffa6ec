WITH mh AS (SELECT DISTINCT ON (warehouse_name, start_time) * FROM warehouse_metering),
g AS (SELECT warehouse_name, sum(credits_used) AS raw, sum(credits_used_compute) AS compute, count(*) AS hours
      FROM mh WHERE start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' GROUP BY 1)
SELECT warehouse_name,
       CASE WHEN lower(warehouse_name) LIKE '%dev%' THEN 'dev' WHEN lower(warehouse_name) LIKE '%prod%' THEN 'prod' ELSE 'other' END AS class,
       round(raw, 2)::DECIMAL(38,2) AS credits,
       (CASE WHEN (hours * 1000000000) = 0 THEN NULL ELSE (sign((compute * 1000000000)::HUGEINT) * sign((hours * 1000000000)::HUGEINT) * ((2 * abs((compute * 1000000000)::HUGEINT) * 10000 + abs((hours * 1000000000)::HUGEINT)) // (2 * abs((hours * 1000000000)::HUGEINT))))::DOUBLE / 10000 END)::DECIMAL(38,4) AS avg_compute_credits
FROM g
