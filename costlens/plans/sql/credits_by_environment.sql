WITH mh AS (SELECT DISTINCT ON (warehouse_name, start_time) * FROM warehouse_metering),
g AS (SELECT CASE WHEN lower(warehouse_name) LIKE '%dev%' THEN 'dev' WHEN lower(warehouse_name) LIKE '%prod%' THEN 'prod' WHEN lower(warehouse_name) LIKE '%staging%' THEN 'staging' WHEN lower(warehouse_name) LIKE '%test%' THEN 'test' ELSE 'other' END AS environment, sum(credits_used) AS raw FROM mh WHERE start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' GROUP BY 1)
SELECT environment, round(raw, 2)::DECIMAL(38,2) AS credits,
       (CASE WHEN ((SELECT sum(raw) FROM g) * 1000000000) = 0 THEN NULL ELSE (sign((raw * 1000000000 * 100)::HUGEINT) * sign(((SELECT sum(raw) FROM g) * 1000000000)::HUGEINT) * ((2 * abs((raw * 1000000000 * 100)::HUGEINT) * 100 + abs(((SELECT sum(raw) FROM g) * 1000000000)::HUGEINT)) // (2 * abs(((SELECT sum(raw) FROM g) * 1000000000)::HUGEINT))))::DOUBLE / 100 END) AS pct_of_total
FROM g
